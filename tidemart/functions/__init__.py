"""Column expressions shared by the operators: time, JSON images, text, rates."""
