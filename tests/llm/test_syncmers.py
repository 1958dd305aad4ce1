"""Test closed syncmer fingerprints against a reference implementation."""

import re

import pytest
import xxhash
from pyspark.sql.functions import col

from haulshare.llm.rows import WORD_PATTERN
from haulshare.llm.syncmers import (
    CHARACTER,
    fingerprint,
    likeness,
    shared_passages,
    with_fingerprint,
)
from haulshare.operators.frames import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_physical_plan,
    generate_words,
)


def chained_hash(tokens):
    digest = 42
    for token in tokens:
        digest = xxhash.xxh64_intdigest(token.encode(), digest)
    return digest - (digest >> 63 << 64)


def closed_syncmers(tokens, k, s):
    smer_hashes = [chained_hash(tokens[i : i + s]) for i in range(len(tokens) - s + 1)]
    windows = {i: smer_hashes[i : i + k - s + 1] for i in range(len(tokens) - k + 1)}
    return [
        i for i, window in windows.items() if min(window) in (window[0], window[-1])
    ]


def compare_pairs(spark, pairs, compare_fn):
    rows = [
        (n, *(None if words is None else " ".join(words) for words in pair))
        for n, pair in enumerate(pairs)
    ]
    pairs_df = local_table(spark, rows, "number int, one string, other string")
    fingerprints_df = pairs_df.withColumns(
        {name: fingerprint(col(name)) for name in ("one", "other")}
    )
    return collect_by_id(
        fingerprints_df.withColumn("result", compare_fn(col("one"), col("other"))),
        "result",
    )


@pytest.mark.parametrize(
    ("k", "s", "token"),
    [(5, 2, WORD_PATTERN), (3, 2, WORD_PATTERN), (12, 5, CHARACTER)],
)
def test_anchors_match_closed_syncmers_with_unique_kmer_hashes(spark, k, s, token):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 9,
        *(
            " ".join(generate_words(length, length, "a b"))
            for length in (2, 5, 6, 7, 3000)
        ),
    ]
    result = with_fingerprint(make_documents(spark, texts), k, s, token=token)
    assert not re.search("Python|Arrow", get_physical_plan(result))

    kmer_hashes = set()
    for text, anchors in zip(texts, collect_by_id(result, "anchors"), strict=True):
        tokens = re.findall(token, text or "")
        positions = closed_syncmers(tokens, k, s)
        assert anchors["positions"] == (positions or [0] * bool(tokens))
        kmer_hashes |= {
            (tuple(tokens[i : i + k]), digest)
            for i, digest in zip(positions, anchors["hashes"])
        }
    assert (
        len(kmer_hashes)
        == len({kmer for kmer, _ in kmer_hashes})
        == len({digest for _, digest in kmer_hashes})
    )


def test_similarity_reflects_text_overlap(spark):
    text = generate_words(1, 900)
    other = generate_words(2, 900)
    pairs = [
        (text, text),
        (text, other),
        (None, []),
        (text, None),
        (["a"], ["a"]),
        (text, text[:600] + other[:300]),
    ]
    assert compare_pairs(spark, pairs, likeness) == [
        1,
        0,
        1,
        0,
        1,
        pytest.approx(0.5, abs=0.05),
    ]


def test_shared_seven_word_passage_guarantees_shared_anchor(spark):
    pairs = [
        (
            generate_words((n, 1), 20)
            + generate_words(n, 7)
            + generate_words((n, 2), 9),
            generate_words(n, 7) + generate_words((n, 3), 30),
        )
        for n in range(200)
    ]
    assert min(compare_pairs(spark, pairs, likeness)) > 0


def test_locates_moved_passages_in_both_texts(spark):
    first = generate_words(1, 100)
    second = generate_words(2, 60)
    pairs = [
        (first + second, second + generate_words(3, 25) + first),
        (first, second),
        (None, first),
        ([], []),
    ]
    moved, *unrelated = compare_pairs(spark, pairs, shared_passages)

    assert unrelated == [[], [], []]
    assert [passage["other_start"] - passage["start"] for passage in moved] == [
        85,
        -100,
    ]
    assert [passage["start"] for passage in moved] == pytest.approx([1, 101], abs=1)
    assert [passage["length"] for passage in moved] == pytest.approx([98, 58], abs=2)


def test_locates_every_occurrence_of_repeated_passage(spark):
    passage = generate_words(1, 60)
    repeated = (
        passage + generate_words(2, 20) + passage + generate_words(3, 30) + passage
    )
    matches, swapped_matches = compare_pairs(
        spark, [(repeated, passage), (passage, repeated)], shared_passages
    )

    assert [match["start"] - match["other_start"] for match in matches] == [0, 80, 170]
    assert [match["other_start"] - match["start"] for match in swapped_matches] == [
        0,
        80,
        170,
    ]
    assert [match["length"] for match in matches + swapped_matches] == pytest.approx(
        [58] * 6, abs=2
    )


def test_matches_full_common_prefix_or_suffix_of_repetitive_texts(spark):
    texts = [
        generate_words(period, period) * (300 // period) for period in (1, 3, 10, 50)
    ]
    pairs = [(text, text[:200] + generate_words("other", 100)) for text in texts]
    pairs += [(text[:17] + ["x"] + text[:200], ["y"] + text[:200]) for text in texts]

    for (left, right), passages in zip(
        pairs, compare_pairs(spark, pairs, shared_passages), strict=True
    ):
        assert max((match["length"] for match in passages), default=0) == pytest.approx(
            198, abs=2
        )
        for match in passages:
            assert (
                left[match["start"] :][: match["length"]]
                == right[match["other_start"] :][: match["length"]]
            )


def test_passage_spans_substituted_words_and_repeated_phrase(spark):
    phrase = generate_words("phrase", 15)
    text = generate_words(1, 40) + phrase + generate_words(2, 80)
    other = phrase + text[:80] + generate_words(3, 20) + text[100:] + phrase
    [passages] = compare_pairs(spark, [(text, other)], shared_passages)
    assert max(match["length"] for match in passages) == pytest.approx(133, abs=2)


def test_passage_includes_prefix_and_suffix_repeated_out_of_order(spark):
    prefix = generate_words("opening", 30)
    suffix = generate_words("closing", 30)
    passage = prefix + generate_words(1, 20) + suffix
    copies = ["x", *suffix, "y", *prefix, "z"]
    [passages] = compare_pairs(
        spark, [(copies + passage, passage + copies)], shared_passages
    )
    assert [
        match["length"]
        for match in passages
        if match["start"] == match["other_start"] + 63
    ] == pytest.approx([78], abs=2)
