"""Structured Streaming jobs over delivered observations and weather replies.

Every job reads its table as a file stream, keeps its progress in a
checkpoint folder, and writes idempotently, so a stop at any point followed
by a restart from the saved progress gives the same final result as one
uninterrupted run.  Jobs run with ``Trigger.AvailableNow``: they process
what has landed and stop, which suits scheduled runs and tests; the same
query runs continuously with a processing-time trigger.
"""
