"""Generic DataFrame operators that take column names as arguments and have no HR-specific logic."""
