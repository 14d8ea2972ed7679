"""Models that estimate missing, unlabelled and implausible planet values."""
