"""Enrich planets with types scraped from web pages, and facilities with descriptive attributes."""
