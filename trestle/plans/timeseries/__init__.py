"""Rates, peaks, totals and running vaccination coverage over daily series."""
