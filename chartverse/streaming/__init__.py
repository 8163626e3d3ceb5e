"""Streaming jobs that incrementally update output tables as input files arrive.

Each job processes the files not yet in its checkpoint, then stops and returns the table, so it can
run on a schedule. Late data is always accepted, so there are no watermarks: the output table is the
state. It records its committed micro-batches, which makes replay after a failure idempotent.
"""
