"""Reading and writing extracts, change logs and lake tables."""
