"""Cleaned and decoded fact tables with one row per sample, event or case."""
