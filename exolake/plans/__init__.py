"""End-to-end pipelines from the raw sources to a published warehouse."""
