"""I/O layer: table schemas, warehouse storage and the raw event log."""
