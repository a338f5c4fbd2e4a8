"""Table schemas, reads with declared schemas, loads and table writes."""
