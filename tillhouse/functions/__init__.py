"""Column functions shared by the operators: exact arithmetic, text cleaning and JSON field parsing."""
