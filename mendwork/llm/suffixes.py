"""Sparse suffix selection, sorting and front coding.

Sorting every suffix would shuffle about fifty times the corpus size. Instead, each text window is
represented by its *anchor* (minimizer): the position of its 16-byte n-gram with the smallest hash.
Equal windows have their anchors at the same offset, and about 18 consecutive windows share one. A
sparse suffix starts at an anchor and also stores the preceding bytes, so it contains each of its
windows in full.

A suffix is stored as a row of bytes, and rows sort lexicographically:

    bytes from the anchor on | preceding bytes, reversed | max lead | min lead

Both text fields are zero-padded. A lead is the distance from the start of a window to its anchor,
and a suffix covers every window from its max lead to its min lead.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from mendwork.llm.blocks import TextBlock

ANCHOR_BYTES = 16

# Number of hash cells used to count anchors and detect those too frequent for one task.
ANCHOR_CELLS = 1 << 20

# `place` is the anchor's offset in its text. A `dense` suffix covers one window, from its start.
# `recurs` marks a suffix that also represents its later duplicates in the same text.
ORIGIN_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<i8"),
        ("place", "<i4"),
        ("dense", "?"),
        ("recurs", "?"),
    ]
)

_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Suffixes(NamedTuple):
    """Suffix rows and their source locations."""

    rows: np.ndarray
    origins: np.ndarray

    def take(self, indices: np.ndarray) -> "Suffixes":
        """Return the suffixes at the given indices."""
        return Suffixes(self.rows.take(indices, axis=0), self.origins.take(indices))

    def leads(self) -> tuple[np.ndarray, np.ndarray]:
        """Return how many bytes before the anchor each suffix's first and last windows start."""
        return self.rows[:, -2].astype(np.int32), self.rows[:, -1].astype(np.int32)


def concat_suffixes(parts: Sequence[Suffixes]) -> Suffixes:
    """Concatenate batches of suffixes in order."""
    return Suffixes(*map(np.concatenate, zip(*parts)))


def as_strings(rows: np.ndarray) -> np.ndarray:
    """View byte rows as fixed-width strings that NumPy can sort and search."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, or 0 if first."""
    differs = rows[1:] != rows[:-1]
    first_diff = differs.argmax(axis=1)
    lcp = np.where(
        differs[np.arange(len(first_diff)), first_diff], first_diff, rows.shape[1]
    )
    return np.append(0, lcp)[: len(rows)].astype(np.int16)


class SuffixLayout:
    """The byte layout of suffix rows for a given window size."""

    def __init__(self, window: int) -> None:
        if not ANCHOR_BYTES < window <= 128:
            raise ValueError(
                f"a window has from {ANCHOR_BYTES + 1} to 128 bytes: {window}"
            )
        self.window = window
        self.max_lead = window - ANCHOR_BYTES
        self.width = (window + self.max_lead + 2 + 7) // 8 * 8

    def suffixes_of(
        self, block: TextBlock, hot_cell_mask: np.ndarray | None = None
    ) -> Suffixes:
        """Extract sparse suffixes that cover each window of a block exactly once.

        An anchor whose cell is set in `hot_cell_mask` produces one dense suffix per window instead.
        """
        data = bytes(self.max_lead) + block.data + bytes(self.window)
        anchors, firsts, lasts = self._anchors(block)
        is_dense = np.zeros(len(anchors), bool)
        if hot_cell_mask is not None:
            ngrams = sliding_window_view(
                np.frombuffer(block.data, np.uint8), ANCHOR_BYTES
            )[anchors]
            is_dense = hot_cell_mask[anchor_cells(ngrams)]
            counts = np.where(is_dense, lasts - firsts + 1, 1)
            offsets = np.arange(counts.sum()) - np.repeat(
                np.cumsum(counts) - counts, counts
            )
            is_dense = np.repeat(is_dense, counts)
            firsts = np.repeat(firsts, counts) + offsets
            anchors = np.where(is_dense, firsts, np.repeat(anchors, counts))
            lasts = np.where(is_dense, firsts, np.repeat(lasts, counts))

        forward_view = sliding_window_view(np.frombuffer(data, np.uint8), self.window)
        reverse_view = sliding_window_view(
            np.frombuffer(data[::-1], np.uint8), self.max_lead
        )
        rows = np.zeros((len(anchors), self.width), np.uint8)
        rows[:, : self.window] = forward_view[anchors + self.max_lead]
        self.lead_bytes(rows)[:] = reverse_view[len(data) - self.max_lead - anchors]
        max_leads = anchors - firsts
        min_leads = anchors - lasts
        rows *= self._text_bytes(max_leads, min_leads).view(np.uint8)
        rows[:, -2], rows[:, -1] = max_leads, min_leads

        chunk_indices = block.pieces_at(anchors)
        origins = np.zeros(len(anchors), ORIGIN_DTYPE)
        origins["doc"], origins["variant"] = block.keys.take(chunk_indices, axis=0).T
        origins["place"], origins["dense"] = (
            block.places_in_text(anchors, chunk_indices),
            is_dense,
        )
        return Suffixes(rows, origins)

    def lead_bytes(self, rows: np.ndarray) -> np.ndarray:
        """Return a view of the bytes preceding each anchor, nearest first."""
        return rows[:, self.window : self.window + self.max_lead]

    def routes(self, suffixes: Suffixes) -> np.ndarray:
        """Compute partition hashes, which are equal for suffixes that have a window in common."""
        hashes = _hash_rows(suffixes.rows[:, :ANCHOR_BYTES])
        dense_indices = np.flatnonzero(suffixes.origins["dense"])
        hashes[dense_indices] = _hash_rows(suffixes.rows[dense_indices])
        return hashes

    def encode(self, run: Suffixes) -> bytes:
        """Front-code and compress a sorted run, omitting each row's padding and common prefix."""
        lcp = common_prefix_lengths(run.rows)
        origins = run.origins.view(np.uint8).reshape(-1, ORIGIN_DTYPE.itemsize)
        metadata = np.column_stack([lcp.astype(np.uint8), run.rows[:, -2:], origins])
        tails = run.rows[self._tail_bytes(lcp, *run.leads())]
        # Store metadata in columnar order, separately from the text, for better compression.
        header = zstandard.compress(metadata.T.tobytes(), 1)
        return len(header).to_bytes(4) + header + zstandard.compress(tails.data, 1)

    def decode(self, encoded: bytes) -> tuple[Suffixes, np.ndarray]:
        """Decode a front-coded run into its suffixes and LCP array."""
        header_end = 4 + int.from_bytes(encoded[:4])
        columns = np.frombuffer(zstandard.decompress(encoded[4:header_end]), np.uint8)
        columns = columns.reshape(3 + ORIGIN_DTYPE.itemsize, -1)
        lcp, max_leads, min_leads = columns[:3].astype(np.int16)
        rows = np.zeros((len(lcp), self.width), np.uint8)
        tails = np.frombuffer(zstandard.decompress(encoded[header_end:]), np.uint8)
        rows[self._tail_bytes(lcp, max_leads, min_leads)] = tails
        rows[:, -2], rows[:, -1] = max_leads, min_leads
        _restore_prefixes(rows, lcp)
        origins = np.ascontiguousarray(columns[3:].T).view(ORIGIN_DTYPE).ravel()
        return Suffixes(rows, origins), lcp

    def _anchors(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offsets of the anchors and of the first and last window each one covers."""
        words = (
            np.ndarray(len(block.data) - 7, "<u8", block.data, strides=1)
            * _HASH_MULTIPLIERS[0]
        )
        hashes = words[:-8] >> np.uint64(29)
        hashes ^= words[8:]
        hashes *= _HASH_MULTIPLIERS[1]
        # Pack the position into the low bits of each hash so one sliding minimum finds both.
        hashes &= ~_POSITION_MASK
        hashes |= np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, self.max_lead + 1 - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        in_bounds = block.window_fits(self.window)
        changes = (hashes[1:] != hashes[:-1]) | (in_bounds[1:] != in_bounds[:-1])
        boundaries = np.concatenate(
            [[0], np.flatnonzero(changes) + 1, [len(in_bounds)]]
        )
        is_valid = in_bounds[boundaries[:-1]]
        firsts = boundaries[:-1][is_valid]
        lasts = boundaries[1:][is_valid] - 1
        return (hashes[firsts] & _POSITION_MASK).astype(np.int64), firsts, lasts

    def _text_bytes(self, max_leads: np.ndarray, min_leads: np.ndarray) -> np.ndarray:
        """Return a mask of the text (non-padding) bytes in rows with the given leads."""
        columns = np.arange(self.width)
        leads = np.arange(self.max_lead + 1)[:, None]
        is_text = (columns < self.window - leads).take(min_leads, axis=0)
        is_text |= ((columns >= self.window) & (columns < self.window + leads)).take(
            max_leads, axis=0
        )
        return is_text

    def _tail_bytes(
        self, lcp: np.ndarray, max_leads: np.ndarray, min_leads: np.ndarray
    ) -> np.ndarray:
        return self._text_bytes(max_leads, min_leads) & ~_prefix_mask(lcp, self.width)


def anchor_cells(rows: np.ndarray) -> np.ndarray:
    """Return the hash cell of the anchor at the start of each row."""
    return (_hash_rows(rows[:, :ANCHOR_BYTES]) % np.uint64(ANCHOR_CELLS)).astype(
        np.int32
    )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for word in rows.view("<u8").T:
        hashes = (hashes ^ word) * _HASH_MULTIPLIERS[1]
        hashes ^= hashes >> np.uint64(32)
    return hashes * _HASH_MULTIPLIERS[0] >> np.uint64(16)


def _prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.tri(width + 1, width, -1, bool).take(lengths, axis=0)


def _restore_prefixes(rows: np.ndarray, lcp: np.ndarray) -> None:
    """Restore zeroed prefixes in place, copying from 1, 2, 4... rows back until complete."""
    missing, distance = lcp.copy(), 1
    pending = np.flatnonzero(missing)
    while len(pending):
        lengths = missing[pending]
        width = min(rows.shape[1], (int(lengths.max()) + 7) // 8 * 8)
        prefixes = rows[:, :width]
        prefixes[pending] |= prefixes[pending - distance] * _prefix_mask(lengths, width)
        missing[pending] = np.minimum(lengths, missing[pending - distance])
        pending = pending[missing[pending] > 0]
        distance = 2 * distance
