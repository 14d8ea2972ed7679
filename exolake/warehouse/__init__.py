"""Build, validate, publish and export the five-table warehouse."""
