"""Micro-batch stream jobs with Structured Streaming.

Counts are computed per micro-batch inside ``foreachBatch`` and written to
one folder per batch id; a batch replayed after a restart finds its
committed output and is skipped, so nothing is duplicated; the checkpoint
records which batches are done."""
