"""Structured Streaming versions of the incremental jobs.

Each ``start_*`` function wires a file-stream source (staged record files or
recorded replies landing in a folder) to a checkpointed sink and returns the
running :class:`StreamingQuery`.  Progress lives in the checkpoint folder, so
a stopped query restarts where it left off; every sink is idempotent per
micro-batch id, so a batch replayed after a failure writes the same result.
The default trigger processes what is available and stops (``availableNow``);
pass ``processing_time`` for an always-on query.
"""
