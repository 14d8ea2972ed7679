"""Transform raw archive and supplement data into typed staging tables."""
