"""Tests for benchmark decontamination: injected leaks, recall against exact cosine search, and individual components."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulshare.llm import queries
from haulshare.llm.cluster_index import ClusterIndex
from haulshare.llm.decontamination import (
    common_subsequence_length,
    build_term_masks,
    with_benchmark_leaks,
)
from haulshare.llm.latent_index import (
    PROBES,
    Terms,
    build_index,
    compute_corpus_stats,
    top_singular_vectors,
)
from haulshare.llm.phrase_index import PhraseIndex
from haulshare.operators.frames import local_table
from tests.llm.support import (
    collect_by_id,
    make_documents,
    get_physical_plan,
    generate_words,
)
from tests.support import read_rows


def paraphrase(words, edit_fraction, seed):
    """Edit exactly `edit_fraction` of the words by random substitution, deletion or insertion."""
    rng = random.Random(seed)
    edited = [[word] for word in words]
    for pos in rng.sample(range(len(words)), int(edit_fraction * len(words))):
        edited[pos] = rng.choice(
            [
                generate_words((seed, pos), 1),
                [],
                [words[pos], *generate_words((seed, pos), 1)],
            ]
        )
    return [word for group in edited for word in group]


def plant_items(items, edit_fraction):
    return [
        " ".join(
            generate_words((n, "before"), n % 70)
            + paraphrase(item, edit_fraction, n)
            + generate_words((n, "after"), 40)
        )
        for n, item in enumerate(items)
    ]


def leaked_items(spark, texts, items, **options):
    """Return the leaked item ids for each tokenised text, given items as (words, answer) pairs."""
    rows = [
        (item_id, " ".join(words), answer)
        for item_id, (words, answer) in enumerate(items)
    ]
    benchmark = local_table(spark, rows, "item_id int, text string, answer string")
    docs = make_documents(spark, list(map(" ".join, texts)))
    result = with_benchmark_leaks(docs, benchmark, answer_col="answer", **options)
    return [
        [leak["item_id"] for leak in doc_leaks]
        for doc_leaks in collect_by_id(result, "leaks")
    ]


def reference_lcs_length(left, right):
    """Compute the length of the longest common subsequence with dynamic programming."""
    row = [0] * (len(right) + 1)
    for left_term in left:
        prev_row = row[:]
        for j, right_term in enumerate(right):
            row[j + 1] = (
                prev_row[j] + 1
                if left_term == right_term
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


@pytest.fixture(scope="module")
def corpus_items(data_root):
    """Return 3,000 items of 15 to 59 terms extracted from documents, plus 400 other documents, all as term lists."""
    texts = [
        re.findall(r"[^\W_]+", (row["text"] or "").lower())
        for row in read_rows(data_root / "sf0.1", "documents")
    ]
    diverse_texts = list(
        {
            tuple(terms[:8]): terms for terms in texts if len(set(terms[:100])) > 60
        }.values()
    )
    return [
        terms[10 : 25 + n % 45] for n, terms in enumerate(diverse_texts[:3000])
    ], diverse_texts[3000:3400]


def test_query_flags_exactly_the_documents_containing_an_item(
    spark, corpus_dir, corpus_texts
):
    def normalise(text):
        return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "

    items = {
        row["item_id"]: normalise(row["text"])
        for row in read_rows(corpus_dir, "benchmark")
        if row["item_id"] >= 0
    }
    expected = [
        sorted(item_id for item_id, item in items.items() if item in text)
        for text in map(normalise, corpus_texts)
    ]
    result = queries.benchmark_contamination(spark, corpus_dir)

    assert any(expected)
    assert "Exchange" not in get_physical_plan(result)
    assert collect_by_id(result, "contaminated", "leaked_items") == [
        (bool(item_ids), item_ids) for item_ids in expected
    ]


def test_multi_pass_search_detects_paraphrases_without_flagging_clean_texts(spark):
    items = [generate_words(seed, 15 + seed % 50) for seed in range(200)]
    clean_texts = [
        " ".join(generate_words((seed, "clean"), 300)) for seed in range(200)
    ]
    scrambled_texts = [" ".join(sorted(item)) for item in items[20:50]]
    trailing_leak_text = " ".join(generate_words("long", 100_000) + items[7]).upper()
    benchmark = local_table(
        spark,
        [(n, " ".join(item)) for n, item in enumerate(items)],
        "item_id int, text string",
    )

    docs = make_documents(
        spark,
        [*plant_items(items, 0.3), trailing_leak_text, *clean_texts, *scrambled_texts],
    )
    leaks = collect_by_id(
        with_benchmark_leaks(docs, benchmark, pass_bytes=40_000), "leaks"
    )
    actual = [[leak["item_id"] for leak in doc_leaks] for doc_leaks in leaks]
    assert (
        np.mean(
            [leaked_ids == [item_id] for item_id, leaked_ids in enumerate(actual[:200])]
        )
        >= 0.97
    )
    assert actual[200:] == [[7], *[[]] * 230]


def test_half_overlap_requires_answer_or_long_exact_match(spark):
    question = generate_words("question", 30)
    exact_half = " ".join(question[:15])
    edited_half = " ".join([*question[:8], "and", *question[8:15]])
    benchmark = local_table(
        spark,
        [("q1", " ".join(question), "42 km")],
        "item_id string, text string, result string",
    )
    clean_texts = [" ".join(generate_words(seed, 100)) for seed in range(50)]
    docs = make_documents(
        spark,
        [
            f"{edited_half}? 42 KM.",
            f"{exact_half}? 43 km.",
            f"{edited_half}? 43 km.",
            "It is 42 km.",
            *clean_texts,
        ],
    )

    leaks = collect_by_id(
        with_benchmark_leaks(docs, benchmark, answer_col="result"), "leaks"
    )
    actual = [
        [(leak["item_id"], leak["overlap"], leak["has_answer"]) for leak in doc_leaks]
        for doc_leaks in leaks
    ]
    assert actual == [[("q1", 0.5, True)], [("q1", 0.5, False)], *[[]] * 52]


def test_ngram_detection_matches_brute_force_at_every_offset(spark):
    def extract_ngrams(words):
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    items = [generate_words(length, length) for length in (45, 59, 64, 200)]
    items.append(items[0][:20] + generate_words("same opening", 30))
    excerpts = [
        item[start : start + size]
        for item in items
        for size in (12, 13)
        for start in range(len(item) - size + 1)
    ]
    texts = [
        generate_words((n, "before"), n % 37)
        + words
        + generate_words((n, "after"), n % 23)
        for n, words in enumerate(excerpts)
    ]
    expected = [
        [
            item_id
            for item_id, item in enumerate(items)
            if extract_ngrams(item) & extract_ngrams(text)
        ]
        for text in texts
    ]

    actual = leaked_items(spark, texts, [(item, None) for item in items])
    assert sum(map(bool, actual)) == sum(map(bool, expected)) > 300
    assert actual == expected


def test_detects_any_40_percent_subsequence_with_answer(spark):
    item = [f"term{i}" for i in range(60)]
    subsequences = [
        sorted(random.Random(n).sample(item, size), key=item.index)
        for size in (24, 23)
        for n in range(50)
    ]
    interleaved = [
        [word for term in subsequence for word in (term, *generate_words((n, term), 2))]
        for n, subsequence in enumerate(subsequences)
    ]
    texts = [
        [*generate_words(n, n), *words, answer]
        for answer in ("yes", "no")
        for n, words in enumerate(interleaved)
    ]

    actual = leaked_items(spark, texts, [(item, "Yes")])
    assert actual[:50].count([0]) == 50
    assert not any(actual[50:])


def test_exact_match_does_not_cross_document_boundaries(spark):
    item = [f"term{i}" for i in range(60)]
    assert not any(leaked_items(spark, [item[10:20] + item[:10]] * 30, [(item, None)]))


def test_short_item_requires_exact_match_and_answer_if_defined(spark):
    items = [
        ("capital of peru", "Lima"),
        ("name the seven hills of old rome", None),
        ("ubiquitous", "everywhere"),
    ]
    items += [("spell necessary", None), ("ka", None), ("", "Lima")]
    cases = {
        "Capital of Peru? It is LIMA.": [0],
        "Capital of Peru? Quito.": [],
        "Capital city of Peru: Lima.": [],
        "Name the seven hills of old Rome!": [1],
        "Name the seven hills of Rome!": [],
        "Ubiquitous: found everywhere.": [2],
        "Ubiquitous.": [],
        "Spell 'necessary'.": [3],
        "ka": [],
    }
    texts = [
        [*generate_words(n, length), case, *generate_words(-n, length)]
        for length in (0, 200)
        for n, case in enumerate(cases)
    ]
    actual = leaked_items(
        spark, texts, [(text.split(), answer) for text, answer in items]
    )
    assert sum(map(len, actual)) == 8
    assert actual == [*cases.values()] * 2


def test_insertion_tolerance_grows_with_item_length(spark):
    items = [[f"term{length}x{i}" for i in range(length)] for length in range(2, 11)]
    cases = [
        (item_id, pos)
        for item_id, item in enumerate(items)
        for pos in range(1, len(item))
    ]
    texts = [
        [
            *generate_words(pos, 7 * pos),
            *items[n][:pos],
            "well",
            *items[n][pos:],
            *generate_words(n, 30),
        ]
        for n, pos in cases
    ]
    actual = leaked_items(spark, texts, [(item, None) for item in items])
    assert actual == [
        [item_id] if len(items[item_id]) > 4 else [] for item_id, _ in cases
    ]


def test_latent_search_alone_finds_paraphrases_from_large_benchmark_in_one_pass(
    spark, corpus_items, monkeypatch
):
    (items, base_texts), rng = corpus_items, random.Random(3)
    texts, expected = [], set()
    for doc_id, base_text in enumerate(base_texts):
        item = items[7 * doc_id]
        edits = [
            [[term], [], [rng.choice(base_text)], [term, rng.choice(base_text)]]
            for term in item
        ]
        edited = [
            term for choices in edits for term in rng.choices(choices, [9, 2, 2, 2])[0]
        ]
        texts.append(" ".join(base_text[: doc_id % 50] + edited + base_text[50:100]))
        if reference_lcs_length(item, edited) >= max(8, 0.6 * len(item)):
            expected.add((doc_id, 7 * doc_id))

    monkeypatch.setattr(
        "haulshare.llm.decontamination.PhraseIndex",
        SimpleNamespace(of=lambda _: PhraseIndex({})),
    )
    benchmark = local_table(
        spark, list(enumerate(map(" ".join, items))), "item_id int, text string"
    )
    result = with_benchmark_leaks(make_documents(spark, texts), benchmark)
    actual = {
        (doc_id, leak["item_id"])
        for doc_id, doc_leaks in enumerate(collect_by_id(result, "leaks"))
        for leak in doc_leaks
    }

    assert "Join" not in get_physical_plan(result)
    assert len(expected) > 300
    assert len(actual & expected) / len(expected) >= 0.97
    assert all(
        reference_lcs_length(items[item_id], texts[doc_id].split())
        >= 0.4 * len(items[item_id])
        for doc_id, item_id in actual - expected
    )


def test_cluster_index_scans_small_fraction_of_large_benchmark(spark, corpus_items):
    items, base_texts = ([" ".join(terms) for terms in texts] for texts in corpus_items)
    corpus_stats = compute_corpus_stats(
        make_documents(spark, base_texts).select("text"), sample_passages=2000
    )
    index = build_index(Terms.of(pa.array(items)), corpus_stats, rank=128)
    query_vectors = index.space.project(
        Terms.of(pa.array(base_texts)).overlapping_passages()[2]
    )

    assert set(np.concatenate(index.clusters.members)) == set(
        range(len(index.passages))
    )
    assert index.clusters.comparisons(query_vectors, PROBES) < 0.1 * len(
        query_vectors
    ) * len(index.passages)


def test_splits_index_that_exceeds_broadcast_limit(spark):
    items = [(generate_words(seed, 30), None) for seed in range(2)]
    texts = [items[0][0], items[1][0] + items[0][0], generate_words("clean", 60)]
    assert leaked_items(spark, texts, items, broadcast_bytes=1) == [[0], [0, 1], []]


@pytest.mark.parametrize("count", [1, 2, 300])
def test_probing_all_clusters_matches_exact_inner_product_search(count):
    rng = np.random.default_rng(count)
    vectors, query_vectors = (
        rng.integers(-2, 3, (num_rows, 6)).astype(np.float32)
        for num_rows in (count, 200)
    )
    vectors[count // 2 :] = vectors[-1]
    pairs = ClusterIndex.of(vectors).search(query_vectors, 4, probes=count)
    assert np.array_equal(
        np.column_stack(pairs), np.argwhere(query_vectors @ vectors.T >= 4)
    )


def test_latent_search_has_high_recall_against_exact_cosine_search(spark):
    items = [generate_words(seed, 16 + seed % 17) for seed in range(500)]
    texts = plant_items(items, 0.4)
    corpus_stats = compute_corpus_stats(
        make_documents(spark, texts).select("text"), sample_passages=500
    )
    item_terms = Terms.of(pa.array(map(" ".join, items), pa.string()))
    doc_terms = Terms.of(pa.array(texts))
    actual = {
        (doc_id, item_id)
        for doc_id, item_id, *_ in build_index(
            item_terms, corpus_stats, rank=128
        ).search(doc_terms, 0.4)
    }

    (item_ids, item_passages), (doc_ids, _, doc_passages) = (
        item_terms.even_passages(),
        doc_terms.overlapping_passages(),
    )
    vocabulary = np.unique(np.vstack([item_passages, doc_passages]))

    def build_unit_vectors(passages):
        vectors = np.zeros((len(passages), len(vocabulary)), np.float32)
        np.add.at(
            vectors,
            (np.arange(len(passages))[:, None], np.searchsorted(vocabulary, passages)),
            1,
        )
        vectors *= corpus_stats.idf[vocabulary]
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    similar_pairs = np.argwhere(
        build_unit_vectors(doc_passages) @ build_unit_vectors(item_passages).T >= 0.45
    )
    expected = {(doc_ids[i], item_ids[j]) for i, j in similar_pairs}
    assert len(expected) > 400
    assert len(actual & expected) / len(expected) >= 0.97
    assert len(actual) < 0.02 * len(items) * len(texts)


def test_idf_is_computed_from_all_documents(spark):
    texts = [f"common word{i % 10}" for i in range(100)] + [None, ""]
    corpus_stats = compute_corpus_stats(
        make_documents(spark, texts).fillna("").select("text"), sample_passages=1
    )
    _, [passage] = Terms.of(pa.array(["common word3 unseen"])).even_passages()
    doc_frequencies = 101 / np.exp(corpus_stats.idf[passage[:3]] - 1) - 1
    assert Counter(doc_frequencies.round().tolist()) == Counter([100, 10, 0])


def test_randomised_svd_finds_leading_singular_vectors():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(300, 5)) * [9, 7, 5, 3, 2] @ rng.normal(size=(5, 200))
    matrix += rng.normal(size=matrix.shape)
    actual = top_singular_vectors(
        lambda basis: matrix.T @ (matrix @ basis), 200, rank=5
    )
    assert np.abs(np.diag(np.linalg.svd(matrix)[2][:5] @ actual)).min() > 0.99


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=80), st.text("abcd", max_size=80))
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    masks = build_term_masks(left)
    length = common_subsequence_length(
        len(left), [masks.get(letter, 0) for letter in right]
    )
    assert length == reference_lcs_length(left, right)


def test_latent_space_matches_exact_svd_of_all_passages(spark):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(12)]
    texts = [" ".join(rng.choices(words, range(1, 13), k=3)) for _ in range(20_000)]
    corpus_stats = compute_corpus_stats(make_documents(spark, texts).select("text"))
    index = build_index(Terms.of(pa.array(["word0 word1"])), corpus_stats, rank=3)

    passages = np.vstack(
        [index.passages, Terms.of(pa.array(texts)).overlapping_passages()[2]]
    )
    terms = np.unique(passages)[:-1]
    vectors = (passages[:, :, None] == terms).sum(axis=1) * index.space.weights[terms]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1:] *= np.sqrt(0.25 / len(texts))
    actual = (
        index.space.loadings[index.space.columns[terms]]
        / index.space.weights[terms, None]
    )
    assert np.abs(
        np.linalg.svd(vectors, full_matrices=False)[2][:3] @ actual
    ) == pytest.approx(np.eye(3), abs=1e-3)
