"""Tests for mixture sampling against hand-computed token budgets and a sequential scan of each leaf."""

import re
from collections import Counter, defaultdict

import pytest
import xxhash

from haulshare.llm import queries, settings
from haulshare.llm.mixing import MixtureLevel, sample_mixture
from haulshare.operators.frames import local_table
from tests.llm.support import get_physical_plan, words_of
from tests.support import read_rows

MIXTURE_LEVELS = [
    MixtureLevel("domain", {"web": 1, "books": 1, "junk": 0}),
    MixtureLevel("lang", {"en": 3}),
    MixtureLevel("source"),
]
LEAF_TOKENS = {
    ("web", "en", "big"): 2000,
    ("web", "en", "small"): 50,
    ("web", None, "big"): 1000,
    ("books", "en", "old"): 100,
    ("books", "de", "old"): 450,
    ("junk", "en", "big"): 500,
}


def hash_rank(*values):
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(
            value.to_bytes(8, "little", signed=True), digest
        )
    return digest - (digest >> 63 << 64)


def make_corpus(spark):
    rows = [
        (None, None, *leaf, 10)
        for leaf, tokens in LEAF_TOKENS.items()
        for _ in range(tokens // 10)
    ]
    return local_table(
        spark,
        rows,
        "doc_id bigint, text string, domain string, lang string, source string, size int",
    )


def allocate_by_weight(budget, capacities, get_weight):
    """Allocate the budget by weight, redistributing any excess from nodes that reach capacity."""
    capped = {}
    while uncapped_nodes := [node for node in capacities if node not in capped]:
        rate = (budget - sum(capped.values())) / sum(
            get_weight(node) for node in uncapped_nodes
        )
        newly_capped = {
            node: capacities[node]
            for node in uncapped_nodes
            if capacities[node] < rate * get_weight(node)
        }
        if not newly_capped:
            return capped | {node: rate * get_weight(node) for node in uncapped_nodes}
        capped |= newly_capped
    return capped


def allocate_leaf_budgets(budget, capacities, levels, depth=0):
    if depth == len(levels):
        return dict.fromkeys(capacities, budget)
    children, level = defaultdict(dict), levels[depth]
    for leaf, capacity in capacities.items():
        children[leaf[depth]][leaf] = capacity
    child_capacities = {name: sum(leaves.values()) for name, leaves in children.items()}
    child_budgets = allocate_by_weight(
        budget,
        child_capacities,
        lambda name: level.weights.get(name, level.other_weight),
    )
    allocations = [
        allocate_leaf_budgets(child_budgets[name], leaves, levels, depth + 1)
        for name, leaves in children.items()
    ]
    return {
        leaf: tokens
        for allocation in allocations
        for leaf, tokens in allocation.items()
    }


def tokens_used_by_leaf(mixture):
    tokens_used = Counter()
    for row in mixture.collect():
        tokens_used[row.domain, row.lang, row.source] += row.tokens_used
    return [tokens_used[leaf] for leaf in LEAF_TOKENS]


def test_redistributes_unused_budget_to_siblings_and_preserves_parent_share(
    spark, as_if_large
):
    assert tokens_used_by_leaf(
        sample_mixture(make_corpus(spark), MIXTURE_LEVELS, 1000, tokens_col="size")
    ) == [325, 50, 125, 100, 400, 0]


@pytest.mark.parametrize(
    ("total", "epochs", "expected"),
    [
        (2150, 1, [1150, 50, 400, 100, 450, 0]),
        (10**9, 3, [6000, 150, 3000, 300, 1350, 0]),
    ],
)
def test_unused_budget_propagates_up_when_siblings_are_at_capacity(
    spark, total, epochs, expected
):
    assert (
        tokens_used_by_leaf(
            sample_mixture(
                make_corpus(spark), MIXTURE_LEVELS, total, epochs, tokens_col="size"
            )
        )
        == expected
    )


def test_query_fills_each_leaf_budget_in_seeded_epoch_order(spark, corpus_dir):
    domain_by_source = {
        source: domain
        for domain, sources in settings.DOMAIN_SOURCES.items()
        for source in sources
    }
    leaves = defaultdict(dict)
    for row in read_rows(corpus_dir, "documents"):
        if size := len(words_of(row["text"])):
            leaves[
                domain_by_source.get(row["source"], "web"), row["lang"], row["source"]
            ][row["doc_id"]] = size
    tokens_by_leaf = {leaf: sum(sizes.values()) for leaf, sizes in leaves.items()}
    capacities = {
        leaf: settings.MAX_EPOCHS * count for leaf, count in tokens_by_leaf.items()
    }

    expected = set()
    for leaf, budget in allocate_leaf_budgets(
        sum(tokens_by_leaf.values()), capacities, settings.MIXTURE
    ).items():
        remaining = int(budget + 0.5)
        for epoch, _, doc_id in sorted(
            (e, hash_rank(0, e, i), i)
            for e in range(settings.MAX_EPOCHS)
            for i in leaves[leaf]
        ):
            if tokens_used := min(remaining, leaves[leaf][doc_id]):
                expected.add((doc_id, epoch, tokens_used))
                remaining -= tokens_used

    result = queries.training_mixture(spark, corpus_dir)
    assert not re.search("Exchange hash|Python|Arrow", get_physical_plan(result))
    assert sorted(
        map(tuple, result.select("doc_id", "epoch", "tokens_used").collect())
    ) == sorted(expected)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("lang", {"en": -1})
