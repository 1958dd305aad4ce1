"""Encode texts with a pair of tokenizers: A, a byte-level BPE, and B, a SentencePiece model with byte fallback."""

import json
import os
import re
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from haulshare.errors import InputError
from haulshare.llm.words import utf8_bytes
from haulshare.session import register_module_by_value

register_module_by_value(__name__)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 6 << 20
# Bytes that a byte-level vocabulary maps to themselves; the rest map, in order, to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# UTF-8 leading bytes that never start a whitespace character.
_NON_SPACE_BYTES = (*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5))


class TokenizerPair(NamedTuple):
    """The contents of both tokenizer files. Serialized with each task, so executors do not need local copies."""

    byte_level: bytes
    piece_model: bytes

    @classmethod
    def read(
        cls, byte_level: str, piece_model: str, folder: str | None = None
    ) -> "TokenizerPair":
        """Read both files. Relative paths are resolved against ``folder``, which defaults to TOKENIZER_DIR."""
        base_dir = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, "."))
        try:
            return cls(
                (base_dir / byte_level).read_bytes(),
                (base_dir / piece_model).read_bytes(),
            )
        except FileNotFoundError as error:
            raise InputError(
                f"The tokenizer {error.filename} is absent; set {TOKENIZER_DIR_ENV_VAR}."
            ) from error


class Tokens(NamedTuple):
    """Token ids and their end byte offsets. Text ``i`` spans the tokens from ``first[i]`` up to ``first[i + 1]``."""

    ids: np.ndarray
    ends: np.ndarray
    first: np.ndarray


class PairEncoder:
    """Loads and runs both tokenizers within a task.

    In typical vocabularies no token crosses a word boundary. In that case texts are split before each word's leading
    space, and each distinct word is encoded once and stored in a size-bounded cache.
    """

    def __init__(self, pair: TokenizerPair) -> None:
        # Disable parallelism because each task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_buffer(pair.byte_level)
        self._b = SentencePieceProcessor(model_proto=pair.piece_model)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self.spellings = _byte_level_token_bytes(self._a), _sentencepiece_token_bytes(
            self._b
        )
        self._splits_at_words = _splits_at_words(self._a, self.spellings[1])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Encode each text with a leading space. Texts that are empty or fail either round trip get no tokens."""
        data, offsets = utf8_bytes(texts)
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1], 0x20)
        offsets = offsets + np.arange(len(offsets))
        word_starts = self._word_starts(data, offsets)
        buffers = [None, pa.py_buffer(word_starts), pa.py_buffer(data)]
        cache_indices = self._numbers(
            pa.Array.from_buffers(pa.large_binary(), len(word_starts) - 1, buffers)
        )

        first_words = np.searchsorted(word_starts, offsets)
        is_valid = has_text & np.logical_and.reduceat(
            self._is_faithful[cache_indices], first_words[:-1]
        )
        cache_indices = cache_indices[np.repeat(is_valid, np.diff(first_words))]
        first_words = np.concatenate([[0], np.cumsum(np.diff(first_words) * is_valid)])

        def to_tokens(encodings: pa.ListArray, vocab: pa.Array) -> Tokens:
            selected = encodings.take(cache_indices)
            ids = selected.flatten().to_numpy()
            return Tokens(
                ids,
                np.cumsum(pc.binary_length(vocab).to_numpy()[ids]),
                _list_offsets(selected)[first_words],
            )

        return to_tokens(self._encodings[0], self.spellings[0]), to_tokens(
            self._encodings[1], self.spellings[1]
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            spaces = np.flatnonzero((data[1:-1] == 0x20) & (data[:-2] != 0x20)) + 1
            is_word_start[spaces] = np.isin(
                data[spaces + 1], _NON_SPACE_BYTES, kind="table"
            )
        is_word_start[offsets] = True
        return np.flatnonzero(is_word_start)

    def _forget(self) -> None:
        self._words, self._is_faithful = pa.array([], pa.large_binary()), np.zeros(
            0, bool
        )
        self._encodings = [pa.array([], _TOKEN_IDS_TYPE)] * 2

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any new words."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Build the hash table on the batch's words and probe it with the cache; a table of the cache is far larger.
        distinct = words.dictionary_encode()
        indices = np.full(len(distinct.dictionary) + 1, -1)
        indices[
            pc.index_in(self._words, distinct.dictionary).fill_null(-1).to_numpy()
        ] = np.arange(len(self._words))
        misses = np.flatnonzero(indices[:-1] < 0)
        indices[misses], new_words = len(self._words) + np.arange(
            len(misses)
        ), distinct.dictionary.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])

        is_lossless = np.ones(len(new_words), bool)
        for i, encodings in enumerate(
            self._encode_words(new_words.cast(pa.large_string()).to_pylist())
        ):
            decoded = pa.ListArray.from_arrays(
                encodings.offsets, self.spellings[i].take(encodings.values)
            )
            is_lossless &= pc.equal(pc.binary_join(decoded, b""), new_words).to_numpy(
                zero_copy_only=False
            )
            self._encodings[i] = pa.concat_arrays([self._encodings[i], encodings])
        self._is_faithful = np.concatenate([self._is_faithful, is_lossless])
        return indices[distinct.indices.to_numpy()]

    def _encode_words(self, words: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        ids_a = [pa.array([], _TOKEN_IDS_TYPE)]
        ids_b = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch in batched(words, _WORDS_PER_CALL):
            encodings = self._a.encode_batch_fast(batch, add_special_tokens=False)
            ids_a.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
            ids_b.append(
                pa.array(
                    self._b.encode([word[1:] for word in batch], num_threads=1),
                    _TOKEN_IDS_TYPE,
                )
            )
        return pa.concat_arrays(ids_a), pa.concat_arrays(ids_b)


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])


def _byte_level_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the raw bytes of each token, indexed by token id."""
    byte_decoder = {
        256 + i: byte
        for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return pa.array(
        [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ],
        pa.binary(),
    )


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> pa.Array:
    def piece_to_bytes(piece: str) -> bytes:
        is_byte = re.fullmatch(r"<0x[0-9A-F]{2}>", piece)
        return (
            bytes.fromhex(piece[3:5])
            if is_byte
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    return pa.array(
        map(piece_to_bytes, model.id_to_piece(list(range(model.get_piece_size())))),
        pa.binary(),
    )


def _splits_at_words(byte_level: Tokenizer, piece_bytes: pa.Array) -> bool:
    """Check that A splits text only by its default regex and that no piece of B has a space after a non-space."""
    config = (
        json.loads(byte_level.pre_tokenizer.__getstate__())
        if byte_level.pre_tokenizer
        else {}
    )
    is_plain = byte_level.normalizer is None and all(
        t.special for t in byte_level.get_added_tokens_decoder().values()
    )
    spans_words = pc.any(pc.match_substring_regex(piece_bytes, "[^ ] ")).as_py()
    return is_plain and config.get("use_regex", False) and not spans_words
