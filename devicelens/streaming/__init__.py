"""Streaming and incremental versions of the event and app-usage rollups.

Results and stored facts are Parquet folders to which each batch appends
(:mod:`devicelens.streaming.folders`); progress and operator state live in
Structured Streaming checkpoints, so a stopped job resumes where it left off.
"""
