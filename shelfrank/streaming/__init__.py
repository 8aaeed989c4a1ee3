"""Structured Streaming jobs: landed-file ingestion and request serving.

Sinks are written from ``foreachBatch`` into one folder per micro-batch id,
overwritten when a batch is replayed, so output is exactly once per
committed batch and a restart from the checkpoint neither loses nor repeats
rows.
"""
