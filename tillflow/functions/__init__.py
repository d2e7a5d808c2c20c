"""Column expressions shared by the operators: time parsing, money, JSON field kinds, labels."""
