"""Student and teacher engagement reports based on the request log."""
