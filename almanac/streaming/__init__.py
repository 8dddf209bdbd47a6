"""Structured Streaming jobs that follow arriving data.

Each job reads a table location as a file stream and handles every micro-batch
with ``foreachBatch``. State that must cover the whole history (which lines were
seen, which messages were processed, the newest snapshot held) lives in stored
tables, not in the streaming state store, so it is bounded by those tables and
survives restarts. Batch handlers are idempotent: a replayed batch id rewrites
the same result, and the checkpoint makes sure no batch is skipped.
"""
