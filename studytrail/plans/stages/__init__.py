"""Intermediate tables of the main jobs, for tracing how a result was derived."""
