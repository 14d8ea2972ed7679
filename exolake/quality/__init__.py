"""Data quality reports on records that a load would reject, drop or change."""
