"""Structured Streaming jobs: file ingest and change-feed aggregates.

Every job keeps its progress in a checkpoint folder and writes its sink so
that a replayed micro-batch rewrites only its own output, so stopping and
restarting at any point never loses or doubles a delivery.
"""
