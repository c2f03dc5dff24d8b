"""Column expressions shared by every log family."""
