"""Column expressions shared by the operators: JSON typing, time parsing, IP checks, text."""
