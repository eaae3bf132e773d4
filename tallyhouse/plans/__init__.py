"""Lazy DataFrame transformations for each layer: bronze, silver, gold, marts and reports."""
