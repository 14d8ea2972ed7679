"""Link records by name: planets to the supplement, and stars to their systems."""
