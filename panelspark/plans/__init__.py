"""Whole jobs composed from the operators, each writing its result as a table."""
