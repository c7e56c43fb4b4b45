"""Analytics queries for each event log, implemented as DataFrame transformations."""
