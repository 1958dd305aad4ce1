"""Test token alignment against a reference that encodes each full text and pairs its tokens by brute force."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from haulshare.errors import InputError
from haulshare.llm import queries
from haulshare.llm.settings import TOKENIZERS
from haulshare.llm.token_alignment import (
    align_tokens,
    count_pairs,
    parse_groups,
    with_link_support,
)
from haulshare.llm.token_pairs import PairEncoder, TokenizerPair
from tests.llm.support import collect_by_id, make_documents, generate_words

TOKENIZER_PAIR = TokenizerPair.read(*TOKENIZERS)
A = Tokenizer.from_buffer(TOKENIZER_PAIR.byte_level)
B = SentencePieceProcessor(model_proto=TOKENIZER_PAIR.piece_model)
A.encode_special_tokens = True
FRAGMENTS = [
    *" " * 6,
    *"\t\n\r\u00a0\u2028\u3000\x85\x1fa'sé漢あ😀▁.0",
    "the",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]


def plain_groups(text):
    """Return the reference alignment groups for a text. Byte-level tokens have one character per byte."""
    a_encoding = A.encode(f" {text}", add_special_tokens=False)
    b_ids = B.encode(text or "")
    b_token_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if B.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(B.id_to_piece, b_ids), strict=True)
    ]
    if not text or b"".join(b_token_bytes) != f" {text}".encode():
        return []
    a_ends = list(accumulate(map(len, a_encoding.tokens)))
    b_ends = list(accumulate(map(len, b_token_bytes)))
    shared_boundaries = set(a_ends) & set(b_ends)
    sides = []
    for ids, ends in ((a_encoding.ids, a_ends), (b_ids, b_ends)):
        sides.append([[]])
        for token_id, end in zip(ids, ends, strict=True):
            sides[-1][-1].append(token_id)
            sides[-1] += [[]] * (end in shared_boundaries)
    return list(zip(*sides, strict=True))[:-1]


def reference_alignment(texts):
    groups_by_doc = list(map(plain_groups, texts))
    links_by_doc = []
    max_counts = defaultdict(int)
    for groups in groups_by_doc:
        links_by_doc.append(Counter())
        for a_ids, b_ids in groups:
            for a, freq in Counter(a_ids).items():
                for b in b_ids:
                    links_by_doc[-1][a, b] += freq
    doc_counts = Counter(pair for links in links_by_doc for pair in links)
    for (a, _), count in doc_counts.items():
        max_counts[a] = max(max_counts[a], count)
    for groups, links in zip(groups_by_doc, links_by_doc, strict=True):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        yield (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                freq
                for pair, freq in links.items()
                if doc_counts[pair] == max_counts[pair[0]]
            ),
            sum(freq * doc_counts[pair] for pair, freq in links.items()),
            hashlib.sha256(serialized.encode()).hexdigest() if groups else "",
        )


@pytest.fixture(scope="module")
def encoder():
    return PairEncoder(TOKENIZER_PAIR)


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    for side, tokens in enumerate(encoder.encode(pa.array(texts))):
        expected = [
            [token_id for group in plain_groups(text) for token_id in group[side]]
            for text in texts
        ]
        assert [
            tokens.ids[start:end].tolist()
            for start, end in zip(tokens.first, tokens.first[1:])
        ] == expected


def test_query_matches_reference_on_sample_corpus(spark, corpus_dir, corpus_texts):
    result = queries.token_alignments(spark, corpus_dir)
    assert collect_by_id(result, *result.columns[1:]) == list(
        reference_alignment(corpus_texts)
    )


def test_link_support_handles_shuffled_rare_pairs_and_huge_groups_without_exploding(
    spark, as_if_large
):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=8)) + " ".join(generate_words(seed, 20))
        for seed in range(60)
    ]
    texts += [None, "", " ", "a▁b", "er" * 50_000 + " " + "er" * 30, "=" * 1001]
    aligned_df = align_tokens(make_documents(spark, texts), TOKENIZER_PAIR).checkpoint()
    result = with_link_support(
        aligned_df, count_pairs(aligned_df), max_broadcast_pairs=100
    )

    expected = [row[:-1] for row in reference_alignment(texts)]
    assert (
        collect_by_id(
            result, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
        )
        == expected
    )
    assert max(row[3] for row in expected) > 2**31
    parsed = collect_by_id(
        aligned_df.filter("doc_id < 64").withColumn(
            "groups", parse_groups(col("groups"))
        ),
        "groups",
    )
    assert [[tuple(group.values()) for group in groups] for groups in parsed] == list(
        map(plain_groups, texts[:64])
    )


def test_missing_tokenizer_raises_input_error(tmp_path):
    with pytest.raises(InputError, match="tokenizer .* is absent"):
        TokenizerPair.read(*TOKENIZERS, folder=str(tmp_path))
