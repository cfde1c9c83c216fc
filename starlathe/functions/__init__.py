"""Column functions: times, text, geography and name similarity."""
