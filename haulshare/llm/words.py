"""Split batches of text into words backed by NumPy arrays, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulshare.llm.batches import expand_group_indices
from haulshare.session import register_module_by_value

register_module_by_value(__name__)

# Matches a character from a script written without spaces (treated as its own term), or non-ASCII punctuation.
_TERM_BREAK = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\p{L}\p{M}\p{N}]"
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_IN_WORD, _SPACE, _CLAUSE_END = range(3)
_BYTE_KINDS = bytes(
    _CLAUSE_END if byte in b".,;:!?\n\v\f\r" else _SPACE if byte in b" \t" else _IN_WORD
    for byte in range(256)
)


class Words(NamedTuple):
    """Words stored as byte ranges of ``data``. Text ``i`` spans the words from ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends - self.starts, seed)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        ).astype(np.int32)
        with_separators = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return with_separators.take(np.arange(0, len(with_separators), 2))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    data, offsets = utf8_bytes(texts)
    return _words_from_mask(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric terms."""
    data, offsets = utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _TERM_BREAK, r" \1 ")
    )
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    return _words_from_mask(data, offsets, is_letter | is_digit | (data >= 0x80))


def split_clauses(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Split texts on whitespace and ``.,;:!?`` into ASCII-lowercased words, and flag those that start a clause.

    A clause ends at any of those punctuation marks, at a line break or at the end of the text.
    """
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    kinds = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
    words = _words_from_mask(data, offsets, kinds == _IN_WORD)
    is_start = np.zeros(len(words.starts) + 1, bool)
    is_start[words.first] = is_start[
        np.searchsorted(words.starts, np.flatnonzero(kinds == _CLAUSE_END))
    ] = True
    return words, is_start[:-1]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets: the start of each text, then the end of the last."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> Words:
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each byte range, read in 8-byte blocks. Different seeds give independent hashes."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    salts = mix64(
        np.arange(lengths.max(initial=0) + 1, dtype=np.uint64) + ((seed + 1) << 32)
    )

    def hash_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            ^ salts[remaining]
        )

    hashes = hash_block(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    groups, block_indices = expand_group_indices((lengths[long_ranges] - 1) // 8)
    range_indices = long_ranges[groups]
    offsets = 8 * (block_indices + 1)
    np.add.at(
        hashes,
        range_indices,
        hash_block(starts[range_indices] + offsets, lengths[range_indices] - offsets),
    )
    return hashes
