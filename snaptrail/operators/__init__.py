"""Reusable DataFrame transformations for any keyed snapshot history."""
