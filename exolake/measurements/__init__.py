"""Statistics over the published star measurements, the largest input dataset."""
