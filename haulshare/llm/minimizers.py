"""Content-defined splitting of strings into overlapping segments, so that identical windows get the same anchor.

A window's anchor is its minimizer: the fixed-length substring with the lowest hash. Adjacent windows usually share a
minimizer, and a segment is a contiguous run of windows that do. Every window belongs to exactly one segment.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from haulshare.llm.words import mix64, utf8_bytes
from haulshare.session import register_module_by_value

register_module_by_value(__name__)

# Windows hashed per batch. Batching keeps the arrays in the CPU cache regardless of string length.
_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class MinimizerSegments(NamedTuple):
    """Per-segment arrays: source row, first window offset, window count, anchor hash and anchor occurrence count."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    occurrences: np.ndarray


def split_by_minimizer(
    strings: pa.Array, window: int, anchor_bytes: int
) -> MinimizerSegments:
    """Split strings into segments of fewer than ``2 * window`` windows. Strings shorter than a window yield none."""
    data, offsets = utf8_bytes(strings)
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    if not (stops > offsets[:-1]).any():
        return MinimizerSegments(*np.zeros((5, 0), np.int64))
    changes, hashes = _find_minimizer_changes(data, window, anchor_bytes)

    boundaries = np.sort(np.concatenate([changes, offsets, stops]))
    rows = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
    runs = np.flatnonzero(boundaries[:-1] < np.minimum(boundaries[1:], stops[rows]))
    rows = rows[runs]
    run_lengths = np.diff(boundaries)[runs]
    starts = boundaries[runs] - offsets[rows]
    anchors = hashes[np.searchsorted(changes, boundaries[runs], "right") - 1]

    # In periodic text the same anchor recurs every period. Merge such runs, up to about one window in length.
    is_boundary = (
        (np.diff(rows) != 0)
        | (np.diff(anchors) != 0)
        | (np.diff(starts // window) != 0)
    )
    first_runs = np.flatnonzero(np.concatenate([[True], is_boundary]))
    occurrences = np.diff(first_runs, append=len(runs))
    return MinimizerSegments(
        rows[first_runs],
        starts[first_runs],
        np.add.reduceat(run_lengths, first_runs),
        anchors[first_runs],
        occurrences,
    )


def _find_minimizer_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer's position changes, and its hash. Ties resolve to the leftmost."""
    batch_results = []
    num_candidates = window - anchor_bytes + 1
    for batch_start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        hashes = _substring_hashes(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1],
            anchor_bytes,
        )
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        changes = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1]]))
        positions = (minima[changes] & _POSITION_MASK).astype(np.int64)
        batch_results.append(
            (
                batch_start + changes,
                batch_start + positions,
                hashes[positions].view(np.int64),
            )
        )
    changes, positions, hashes = map(np.concatenate, zip(*batch_results, strict=True))
    is_new_position = np.diff(positions, prepend=-1) > 0
    return changes[is_new_position], hashes[is_new_position]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by combining the hashes of its two halves."""
    span = min(length, 8)
    uint64_view = np.ndarray(
        len(data) - span + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = mix64(uint64_view & np.uint64((1 << 8 * span) - 1))
    while span < length:
        step = min(span, length - span)
        hashes = hashes[:-step] * (_HASH_MULTIPLIER + 2 * span) + hashes[step:]
        span = span + step
    return hashes
