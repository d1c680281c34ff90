"""Structured Streaming jobs.

Every job keeps its progress (source offsets, and aggregation state where there is
any) in a checkpoint folder, so a stopped job resumes where it left off. Results
land in tables through ``foreachBatch`` writes that are idempotent per batch: a batch
replayed after a failure rewrites the same output instead of adding to it.
"""
