"""Data sources and sinks: table definitions, input directories and the warehouse."""
