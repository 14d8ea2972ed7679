"""Column expressions for cell parsing, names, HTML text, physics and habitable zones."""
