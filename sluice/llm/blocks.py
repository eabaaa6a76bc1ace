"""Texts packed into compressed blocks, for operators that look at a text more
than once and exchange something for each block in between."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa

from sluice.llm.words import row_chunks, text_bytes

BLOCK_BYTES = 16_000_000


def to_blob(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(blob: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(blob).read_next_batch()


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row (block, texts) for about ``BLOCK_BYTES`` of the second column;
    a longer text is a block of its own.  Write the result before using it
    twice: block numbers are random."""
    for batch in batches:
        offsets = text_bytes(batch.column(1))[1]
        for a, b in row_chunks(offsets, BLOCK_BYTES):
            block = int.from_bytes(os.urandom(7))
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([to_blob(batch.slice(a, b - a))], pa.binary())], ["block", "texts"])
