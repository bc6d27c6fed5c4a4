"""Structured Streaming jobs: continuous bronze ingest, windowed reply health and silver upserts.

Each job keeps its progress in a checkpoint folder, so it can be stopped and restarted
at any point. Micro-batch outputs are written to folders named by batch id, which a
replayed batch overwrites, so a restart neither loses nor duplicates rows.
"""
