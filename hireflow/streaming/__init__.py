"""Structured Streaming forms of the batch jobs.

Each stream reuses the batch operators inside ``foreachBatch``. Outputs are
written under a store folder keyed by micro-batch id, one fresh folder per
attempt; a micro-batch whose marker output committed is skipped, so a
retried micro-batch adds nothing, and the checkpoint makes a restart resume
where the last run stopped.
"""
