"""The named analyses over the measurement table, each a function from DataFrame to DataFrame."""
