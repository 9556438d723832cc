"""Cleaning of the property-sales table, step by step and end to end."""
