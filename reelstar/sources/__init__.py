"""Readers and writers. Every reader declares its schema."""

from reelstar.sources.tables import (
    BATCH,
    RawInputs,
    read_batches,
    read_raw,
    read_table,
    write_and_read,
    write_batch,
    write_first_batch,
    write_table,
)

__all__ = [
    "BATCH",
    "RawInputs",
    "read_batches",
    "read_raw",
    "read_table",
    "write_and_read",
    "write_batch",
    "write_first_batch",
    "write_table",
]
