"""Column expressions shared by the operators: parsing, date/time handling and report metrics."""
