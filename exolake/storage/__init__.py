"""Table storage for jobs: scratch space and versioned output directories."""
