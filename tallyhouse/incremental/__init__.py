"""Incremental table updates from new loads and corrections."""
