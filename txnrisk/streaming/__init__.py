"""Structured Streaming jobs: continuous bronze landing, incremental silver,
hourly volumes, grid-cell velocity, alert scoring and destination fan-in.

Every job keeps its progress in a checkpoint under the shared folder, so a
stopped job resumes where it left off. Jobs that must revise earlier output
(upserts, late rows) use ``foreachBatch`` with idempotent merges that rewrite
only the table partitions a micro-batch touches.
"""
