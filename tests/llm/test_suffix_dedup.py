"""Test BWT merging against a full suffix sort, and repeated-byte removal against brute-force window counts."""

import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from haulshare.llm import bwt, minimizers, suffix_dedup
from haulshare.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_words,
)

PARTS = st.sampled_from([b"a", b"b", b"\x00", "é".encode(), b"aaaaaaa", b"abracadabra"])
STRINGS = st.lists(
    st.lists(PARTS, min_size=1, max_size=9).map(b"".join), min_size=1, max_size=5
)


def reference_suffix_dedup(texts, window):
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[i : i + window]
        for content in contents
        for i in range(len(content) - window + 1)
    )
    for content in contents:
        is_removed = np.zeros(len(content), bool)
        for i in range(len(content) - window + 1):
            if window_counts[content[i : i + window]] > 1:
                is_removed[i : i + window] = True
        runs = [
            list(run)
            for removed, run in groupby(range(len(content)), is_removed.item)
            if removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield len(content), is_removed.sum(), spans, np.frombuffer(content, np.uint8)[
            ~is_removed
        ].tobytes()


def collect_dedup_results(spark, texts, *args, **kwargs):
    result = remove_repeated_bytes(make_documents(spark, texts), *args, **kwargs)
    return collect_by_id(result, "n_bytes", "n_removed", "removed_spans", "kept_bytes")


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 35))
def test_shard_merge_sorts_suffixes_and_computes_lcp_array(collections, depth):
    transforms, orders = zip(
        *(bwt.compute_bwt(pa.array(strings)) for strings in collections), strict=True
    )
    strings = [
        collection[i]
        for collection, order in zip(collections, orders, strict=True)
        for i in order
    ]
    shards = bwt.ShardedBWT(transforms)
    rows = shards.rows_by_position(np.array(list(map(len, strings))))
    suffix_by_row = dict(
        zip(
            rows,
            (string[i:] for string in strings for i in range(len(string))),
            strict=True,
        )
    )

    merged = shards.merge(depth)

    suffixes = [suffix_by_row.get(row, b"")[:depth] for row in merged.interleave]
    assert sorted(merged.interleave) == list(range(len(suffix_by_row) + len(strings)))
    assert suffixes == sorted(suffixes)
    assert merged.common_prefixes.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=80).map(str.encode), min_size=1),
    st.integers(1, 12),
    st.integers(0, 9),
)
def test_minimizer_split_covers_each_window_once_with_consistent_anchors(
    strings, anchor_bytes, extra_bytes
):
    window = anchor_bytes + extra_bytes
    anchor_by_window = {}
    positions = []
    for row, start, count, anchor, occurrences in zip(
        *minimizers.split_by_minimizer(pa.array(strings), window, anchor_bytes)
    ):
        windows = [strings[row][i : i + window] for i in range(start, start + count)]
        positions += [(row, i) for i in range(start, start + count)]
        assert all(
            anchor_by_window.setdefault(string, anchor) == anchor for string in windows
        )
        assert count < 2 * window and (occurrences > 1 or len(set(windows)) == count)
    assert positions == [
        (row, i)
        for row, string in enumerate(strings)
        for i in range(len(string) - window + 1)
    ]


def test_removes_injected_duplicates_at_exact_byte_offsets(spark):
    def make_text(seed, size):
        return " ".join(generate_words(seed, size))[:size]

    exact = make_text("exact", 200)
    short = make_text("short", 199)
    halves = make_text("halves", 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{make_text(n, 500)}{n}{exact}{n}{make_text(-n, 50)}{n}{short}{n}"
            for n in (1, 2)
        ),
        *(
            f"{make_text(n, 40_000)}{char}{make_text('tail', 250)}"
            for n, char in ((3, "é"), (4, "ĩ"))
        ),
        *(halves, make_text(5, 300) + halves[:150], halves[150:] + make_text(6, 300)),
        *(
            "y" * 200,
            "z" * 201,
            "abc" * 67,
            "xyz" * 68,
            make_text("twice", 400) * 2,
            *[make_text("copy", 900)] * 3,
        ),
    ]
    results = collect_dedup_results(spark, texts)

    assert results == list(reference_suffix_dedup(texts, 200))
    removed_bytes = [row[1] for row in results[len(EDGE_CASE_TEXTS) :]]
    assert removed_bytes == [
        200,
        200,
        251,
        251,
        0,
        0,
        0,
        0,
        201,
        0,
        204,
        800,
        *[900] * 3,
    ]


def test_frequent_passage_is_resplit_until_no_anchor_is_skewed(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(1)
    passage = " ".join(generate_words("hot", 12))
    max_anchor_counts = []
    texts = [" ".join(generate_words(seed, rng.randrange(30))) for seed in range(300)]
    texts[::3] = [
        f"{text}{passage[: rng.randrange(20, 80)]}{text[::-1]}" for text in texts[::3]
    ]
    original_single_windows = suffix_dedup._single_windows

    def spy_single_windows(pieces_df, *args):
        max_anchor_counts.append(
            max(Counter(row.anchor for row in pieces_df.collect()).values(), default=0)
        )
        return original_single_windows(pieces_df, *args)

    monkeypatch.setattr(suffix_dedup, "_single_windows", spy_single_windows)
    texts += texts[:20]
    assert collect_dedup_results(
        spark, texts, 24, anchor_bytes=12, bucket_bytes=480
    ) == list(reference_suffix_dedup(texts, 24))
    assert len(max_anchor_counts) > 1 and max(max_anchor_counts) <= 20
