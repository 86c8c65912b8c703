"""End-to-end jobs: read-only jobs over a source folder, and runs that write tables."""
