"""Column expressions: envelope parsing, field binding, time and rendering."""
