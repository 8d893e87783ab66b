"""Structured Streaming jobs over arriving rating documents and ratings.

Sources are folders of Parquet files read with declared schemas; every job
keeps its progress in a checkpoint folder, so a stopped job restarts where it
left off without losing or repeating input.
"""
