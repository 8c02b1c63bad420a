"""Generic DataFrame operators, independent of the flight domain."""
