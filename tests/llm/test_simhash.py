"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import string

import numpy as np
import pytest
import xxhash

from haulshare.llm import queries
from haulshare.llm.simhash import drop_near_duplicates, near_duplicate_groups
from haulshare.llm.vantage_tree import spanning_links
from haulshare.operators.components import connected_components
from haulshare.operators.frames import local_table
from haulshare.session import ROWS_PER_TASK_KEY
from tests.llm.support import collect_by_id, make_documents, generate_words, words_of
from tests.support import session_settings


def plain_simhash(text):
    words = words_of(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_ids(fingerprints, max_distance):
    points = np.array(fingerprints, np.uint64)
    component_ids = np.full(len(fingerprints), -1)
    for start in range(len(points)):
        stack = [start] if component_ids[start] < 0 else []
        while stack:
            neighbours = np.flatnonzero(
                (np.bitwise_count(points ^ points[stack.pop()]) <= max_distance)
                & (component_ids < 0)
            )
            component_ids[neighbours] = start
            stack += neighbours.tolist()
    return component_ids.tolist()


def test_query_matches_pairwise_comparison(spark, corpus_dir, corpus_texts):
    ids, *actual = zip(
        *collect_by_id(
            queries.near_duplicates(spark, corpus_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
    )
    fingerprints = list(map(plain_simhash, corpus_texts))
    assert list(actual[0]) == [f"{fingerprint:016x}" for fingerprint in fingerprints]
    assert list(actual[1]) == [
        ids[root] for root in reference_component_ids(fingerprints, 3)
    ]


@pytest.mark.parametrize(
    ("max_distance", "shard_size", "links_per_task"),
    [(3, 300, 20_000), (4, 5000, 10**6)],
)
def test_vp_trees_preserve_connectivity_of_pairs_chains_and_dense_cluster(
    spark, max_distance, shard_size, links_per_task
):
    rng = random.Random(7)

    def flip_bits(point, count, bits=range(64)):
        return point ^ sum(1 << bit for bit in rng.sample(bits, count))

    points = [rng.getrandbits(64) for _ in range(2500)]
    points += [flip_bits(point, rng.randint(1, 5)) for point in points]
    for _ in range(300):
        points.append(flip_bits(points[-1], 3))
    points += [
        flip_bits(points[0], rng.randint(2, 7), range(0, 64, 3)) for _ in range(1500)
    ]
    points = list(set(points))
    rows = list(enumerate(np.array(points, np.uint64).view(np.int64).tolist()))
    nodes = local_table(spark, rows, "node bigint, fingerprint bigint")

    with session_settings(spark, {ROWS_PER_TASK_KEY: str(links_per_task)}):
        roots = dict(
            connected_components(
                spanning_links(nodes, max_distance, shard_size, 2000)
            ).collect()
        )
    assert [
        roots.get(node, node) for node in range(len(points))
    ] == reference_component_ids(points, max_distance)


def test_handles_null_and_duplicate_ids(spark):
    text, second_text, third_text = (
        " ".join(generate_words(seed, 3000)) for seed in range(3)
    )
    docs = make_documents(
        spark,
        [text, text, f"{text} more", text.upper(), second_text, third_text],
        ids=[7, 7, 5, None, 7, None],
    )
    groups = near_duplicate_groups(docs).select("doc_id", "component_id")
    assert sorted(map(tuple, groups.collect()), key=repr) == [
        (5, 5),
        (7, 5),
        (7, 5),
        (7, 7),
        (None, 5),
        (None, None),
    ]
    assert set(map(tuple, drop_near_duplicates(docs).collect())) == {
        (5, f"{text} more"),
        (7, second_text),
        (None, third_text),
    }


def test_deduplicates_large_group_without_broadcast(spark, as_if_large):
    texts = [
        "the same few words again" if i % 3 else " ".join(generate_words(i, 50))
        for i in range(300)
    ]
    assert collect_by_id(
        drop_near_duplicates(make_documents(spark, texts)), "doc_id"
    ) == [0, 1, *range(3, 300, 3)]
