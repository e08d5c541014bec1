"""Structured Streaming forms of the jobs.

Every function takes a streaming DataFrame of a feed, folders for the
results and the checkpoint, and a trigger, and returns the started query.
Results are written so that replaying a micro-batch after a failure writes
the same files again: file sinks in append mode, or ``foreachBatch`` writes
into a folder named by the batch id.
"""
