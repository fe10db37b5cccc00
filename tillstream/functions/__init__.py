"""Column expressions: time windows, exact money, text formats, JSON events."""
