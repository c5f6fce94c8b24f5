"""Operators over the discharge star and the raw delivery; each returns a DataFrame."""
