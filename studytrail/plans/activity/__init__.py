"""The student activity report, its supporting listings, and data quality checks."""
