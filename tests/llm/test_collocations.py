"""Tests for branch-and-bound collocation mining against a brute-force reference."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from haulshare.llm import collocations
from haulshare.llm.collocations import mine_collocations
from haulshare.operators.frames import local_table
from tests.llm.support import EDGE_CASE_TEXTS


def reference_collocations(rows, top_k, min_count, max_words=5, replace_percent=100):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", clause)
            for size in range(1, max_words + 1):
                counts_by_lang[lang or "und"].update(
                    tuple(words[start : start + size])
                    for start in range(len(words) - size + 1)
                )

    for lang, counts in sorted(counts_by_lang.items()):
        n_words, ranking = (
            sum(count for words, count in counts.items() if len(words) == 1),
            [],
        )
        candidates = {
            " ".join(words): words
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        }
        for phrase, words in candidates.items():
            count, split_counts = counts[words], [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            superphrase_counts = [
                counts[candidates[other]]
                for other in candidates
                if other != phrase and f" {phrase} " in f" {other} "
            ]
            if 100 * max(superphrase_counts, default=0) < replace_percent * count:
                left_count, right_count = min(
                    split_counts,
                    key=lambda split, count=count, n_words=n_words: 1000
                    * count
                    * n_words
                    // (split[0] * split[1]),
                )
                ranking.append(
                    (
                        phrase,
                        count,
                        left_count,
                        right_count,
                        n_words,
                        1000 * count * n_words // (left_count * right_count),
                    )
                )
        ranking.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(ranking[:top_k], start=1)
        )


def collect_collocations(spark, rows, *args, **options):
    docs = local_table(spark, rows, "lang string, text string").repartition(3)
    return sorted(map(tuple, mine_collocations(docs, *args, **options).collect()))


def generate_text_with_idioms(seed, idioms, length=60):
    """Generate random text from stop words and punctuation, with occasional idioms."""
    rng = random.Random(seed)
    choices = [*"the of a in to".split(), ",", ".\n", "\t", *idioms]
    return " ".join(
        rng.choices(
            choices, [30, 20, 15, 10, 8, 4, 4, 1, *[0.5] * len(idioms)], k=length
        )
    )


IDIOMS = [
    "New York",
    "new york city",
    "the Rio de la Plata delta",
    "ad hoc",
    "ÉCOLE libre",
    "École libre",
]
IDIOMS += ["～ z", "😀 z"]


@pytest.mark.parametrize(
    ("top", "options"), [(400, {}), (6, {"max_words": 3, "replace_percent": 40})]
)
def test_search_matches_brute_force(spark, top, options):
    rows = [
        (["en", "en", "fr", None, "und"][n % 5], generate_text_with_idioms(n, IDIOMS))
        for n in range(150)
    ]
    rows += [("odd", text) for text in EDGE_CASE_TEXTS] + [
        ("ha", "ha " * 12),
        ("tie", "～ z. 😀 y. b a. " * 5),
    ]
    # A two-cell prefilter passes nearly every phrase; its false positives must not change the result.
    result = collect_collocations(
        spark, rows, top, min_count=5, sieve_bytes=16 if options else 1 << 16, **options
    )

    assert result == list(reference_collocations(rows, top, 5, **options))
    assert [row[2] for row in result if row[0] == "tie"] == ["b a", "～ z", "😀 y"]


def test_prunes_common_words_but_expands_ties_at_score_cutoff(
    spark, as_if_large, monkeypatch
):
    # "late pair" ties with "early bird" on score and has a higher count, but is first expanded in a later wave.
    filler = [f"w{n}." for n in range(40)] * 4 + [f"v{n}." for n in range(300)] * 6
    rows = [
        ("en", "early bird. bird. " * 4 + "late pair. " * 8 + " ".join(filler)),
        ("en", generate_text_with_idioms(0, [], 3000)),
    ]
    expanded = []
    original_count_wave = collocations._count_wave

    def spy_count_wave(texts, wave, *args):
        expanded.append({row.phrase for row in wave.collect()})
        return original_count_wave(texts, wave, *args)

    monkeypatch.setattr(collocations, "_count_wave", spy_count_wave)
    result = collect_collocations(spark, rows, 1, min_count=4)

    assert (
        result == list(reference_collocations(rows, 1, 4))
        and result[0][2] == "late pair"
    )
    assert "early bird" in expanded[1] and expanded[2:] == [
        {"bird", "late", "pair"},
        {"late pair"},
    ]


def test_phrase_with_infrequent_subphrase_is_not_counted(spark, monkeypatch):
    # Every word is frequent, but none is adjacent to the idiom more than twice.
    rows = [("en", f"w{n} ad hoc w{n + 1}. " + f"w{n}. " * 5) for n in range(40)]
    counted = set()
    original_frequent = collocations._frequent

    def spy_frequent(partial_counts, min_count):
        counted.update(row.phrase for row in partial_counts.collect())
        return original_frequent(partial_counts, min_count)

    monkeypatch.setattr(collocations, "_frequent", spy_frequent)
    assert collect_collocations(spark, rows, 10, min_count=5) == list(
        reference_collocations(rows, 10, 5)
    )
    assert "ad hoc" in counted and not [
        phrase for phrase in counted if phrase.count(" ") > 1
    ]


def test_longer_phrase_under_pruned_node_still_replaces_subphrase(spark):
    # "the" is pruned once "early bird" fills the top-k, two waves before "rio de la plata" is scored.
    filler = [f"w{n}." for n in range(40)] * 4 + [f"v{n}." for n in range(300)] * 6
    rows = [
        (
            "en",
            "early bird. bird. " * 4
            + "the rio de la plata. " * 4
            + "the. " * 500
            + " ".join(filler),
        )
    ]
    result = collect_collocations(spark, rows, 1, min_count=4)

    assert (
        result == list(reference_collocations(rows, 1, 4))
        and result[0][2] == "early bird"
    )


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [
        (10**13 + 1, 10**15 - 1, 10**13 + 1, 10**15),
        (3 * 10**12, 7 * 10**14, 7 * 10**12, 3 * 10**14),
    ]
    counts_df = local_table(spark, cases, "a bigint, n bigint, l bigint, r bigint")
    assert [
        row[0]
        for row in counts_df.select(collocations.score(*map(col, "anlr"))).collect()
    ] == [999, 1000]
