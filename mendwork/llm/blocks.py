"""Pack a partition's texts into bounded-size blocks for vectorized processing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class TextBlock(NamedTuple):
    """Concatenated text chunks, with each chunk's keys, end position and source text offset."""

    data: bytes
    keys: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def pieces_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the chunk containing each byte position in `data`."""
        return np.searchsorted(self.ends, positions, side="right")

    def places_in_text(
        self, positions: np.ndarray, chunk_indices: np.ndarray
    ) -> np.ndarray:
        """Convert positions in `data` to source text offsets, given their chunk indices."""
        return positions + (self.offsets - np.append(0, self.ends[:-1]))[chunk_indices]

    def window_fits(self, window: int) -> np.ndarray:
        """Return a mask of the sliding windows of `window` bytes that lie within one chunk."""
        mask = np.ones(len(self.data) - window + 1, bool)
        mask[self.ends[:-1, None] - np.arange(1, window)] = False
        return mask


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int, window: int
) -> Iterator[TextBlock]:
    """Yield blocks of about `block_size` bytes from Arrow record batches.

    Each batch has long key columns followed by a binary text column. Large texts are split into
    overlapping chunks so that each sliding window of `window` bytes lies in exactly one chunk.
    Texts that are null or shorter than `window` are skipped.
    """
    chunks = []
    keys = []
    offsets = []
    buffered_bytes = 0
    for batch in batches:
        *key_columns, texts = batch.columns
        for key, value in zip(
            zip(*(column.to_pylist() for column in key_columns)), texts
        ):
            text = value.as_py() or b""
            for offset in range(0, len(text) - window + 1, block_size):
                chunks.append(text[offset : offset + block_size + window - 1])
                keys.append(key)
                offsets.append(offset)
                buffered_bytes += len(chunks[-1])
                if buffered_bytes >= block_size:
                    yield _build_block(chunks, keys, offsets)
                    chunks = []
                    keys = []
                    offsets = []
                    buffered_bytes = 0
    if chunks:
        yield _build_block(chunks, keys, offsets)


def _build_block(
    chunks: list[bytes], keys: list[tuple], offsets: list[int]
) -> TextBlock:
    ends = np.cumsum([len(chunk) for chunk in chunks])
    return TextBlock(
        b"".join(chunks), np.array(keys, np.int64), ends, np.array(offsets)
    )
