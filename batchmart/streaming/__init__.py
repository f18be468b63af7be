"""Structured Streaming jobs of the booking load.

Streams read landed files with the file source and a checkpoint, so a
restart neither skips nor repeats a file. Each micro-batch writes its results
to its own ``epoch=<id>`` partition with overwrite, which makes a replayed
micro-batch idempotent, and then refreshes the affected batch labels of the
derived tables from those mergeable partial results. No watermark is used:
a partner file may arrive arbitrarily late, and state lives in tables.
"""
