"""Column-level helpers: reading values, times, grades and statistics from the raw text."""
