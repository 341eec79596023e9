"""Platform traffic reports: peak load, error rates and traffic sources."""
