"""Structured Streaming jobs that incrementally update versioned tables.

Each job takes its input streams, its tables and a checkpoint directory, and returns the started query.
With a trigger interval (``every``, such as ``"60 minutes"``), it runs until stopped; otherwise it processes
the available data and stops. Restarting from the same checkpoint resumes with exactly-once semantics.
"""
