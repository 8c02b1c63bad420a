"""Warehouse models implemented as pure DataFrame transformations."""
