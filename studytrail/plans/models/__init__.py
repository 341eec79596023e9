"""Machine learning models trained on the request log and enrollments."""
