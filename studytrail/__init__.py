"""PySpark jobs for the dumps, request log and exports of a learning platform."""
