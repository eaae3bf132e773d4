"""Readers and writers for feeds, layer tables, versioned tables, CSV exports and scratch space."""
