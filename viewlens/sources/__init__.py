"""Table schemas, readers, API page parsing and the landing zone."""
