"""DataFrame-to-DataFrame operators: periods, events, fleet, availability, reports, quality."""
