"""Reusable DataFrame transformations, all robust to heavy key skew."""
