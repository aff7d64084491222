"""Column expressions shared by every layer: time, units, JSON, labels and aggregates."""
