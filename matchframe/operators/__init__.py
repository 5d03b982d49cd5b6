"""Generic DataFrame operators that take column names, so they work on any table."""
