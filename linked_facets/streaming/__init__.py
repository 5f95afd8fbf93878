"""Structured Streaming jobs that incrementally update stored results from staged lines.

Each job takes a stream of lines and a warehouse, and returns a writer that only needs a trigger
and `start()`. Checkpoints are stored in the warehouse, so a restarted job resumes where it stopped.
Results are independent of batch boundaries, arrival order, duplicate lines and restarts. No
watermarks are used, because late data must always be processed.
"""
