"""Column expressions: numbers, names, CSV text, HTML markup and display text."""
