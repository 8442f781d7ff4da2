"""Data sources and sinks: table schemas, stored pages, exports and the warehouse."""
