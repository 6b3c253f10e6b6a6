"""Structured Streaming jobs.

Each sink is an append-only log written by ``foreachBatch``: a micro-batch
appends only rows not already in the log, so replaying a batch after a
failure (the checkpoint re-runs an uncommitted batch) adds nothing. The
result is a reduction over the log, which makes it exact whatever the order
in which late and repeated rows arrive.
"""
