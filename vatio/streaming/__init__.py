"""Structured Streaming jobs over the landed feeds.

Streams are read from the landed tables with the file source, their progress
lies in the query's checkpoint, and results go to change-log tables written
with ``foreachBatch``: each micro-batch writes its rows to its own folder,
named by batch id, committed by a rename, so a batch replayed after a restart
is written at most once. Readers take the current rows per key.
"""
