"""Structured Streaming jobs that keep the event log and harsh-driving table current."""
