"""Restartable Structured Streaming loads and fits.

Every job reads a table as a file stream, keeps what it must remember in
Spark's checkpointed state store, and publishes each micro-batch through an
idempotent ``foreachBatch`` sink: the rows of epoch N go to the partition
``epoch=N`` of an output folder and are overwritten, never appended twice,
when a restart replays that epoch. Readers of the output fold the epochs back
into one current table.
"""
