"""Column expressions shared by the operators: cleaning, keys and event parsing."""
