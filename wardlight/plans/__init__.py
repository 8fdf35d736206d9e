"""Whole jobs over a folder of raw tables."""
