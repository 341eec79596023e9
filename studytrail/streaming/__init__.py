"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job reads from a ``landing`` directory and stores its checkpoint and tables in a ``state``
directory. It processes all available files, stops, and returns its output table. The next run
replays any interrupted batch and picks up new files.
"""
