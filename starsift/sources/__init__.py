"""Data sources and sinks: input table schemas, CSV exports and versioned outputs."""
