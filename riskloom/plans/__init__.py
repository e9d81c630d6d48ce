"""Credit feature plans. Each takes tables and returns a table, without reading or writing paths."""
