"""Approximate queries with known error bounds, computed from compact sketches."""
