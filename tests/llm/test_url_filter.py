"""Test URL classification against a brute-force reference that checks every rule against every URL."""

import random
import re

from pyspark.sql.functions import col, count_if

from haulshare.llm import queries, settings, url_filter
from haulshare.llm.bloom_cascade import BloomCascade
from haulshare.llm.url_filter import classify_urls
from haulshare.operators.frames import local_table
from tests.llm.support import collect_by_id, get_physical_plan
from tests.support import read_rows

RESULT_COLUMNS = ("host", "path", "rule", "verdict")


def reference_verdict(url, rules, blocked_words):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    if matching_rules:
        return host, path, max(matching_rules)[3], max(matching_rules)[2]
    return (
        host,
        path,
        None,
        "block" if set(re.findall("[a-z0-9]+", host)) & set(blocked_words) else "allow",
    )


def test_query_matches_reference_without_joins(spark, corpus_dir):
    pages = sorted(read_rows(corpus_dir, "pages"), key=lambda page: page["page_id"])
    result = queries.url_verdicts(spark, corpus_dir)
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(result))
    assert collect_by_id(result, *RESULT_COLUMNS) == [
        reference_verdict(page["url"], settings.URL_RULES, settings.BLOCKED_HOST_WORDS)
        for page in pages
    ]


def test_overlapping_rules_match_reference_across_multiple_cascades(spark):
    rng = random.Random(3)

    def generate_host(num_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "bets", "cd", "e-f"], k=num_labels)
        )

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/xé"], k=rng.randrange(3)))

    rules = [
        (
            rng.choice(["allow", "block"]),
            generate_host(rng.randint(2, 3)),
            generate_path(),
        )
        for _ in range(300)
    ]
    urls = [
        f"http://{generate_host(rng.randint(1, 4)).upper()}{generate_path()}{suffix}"
        for suffix in ["", "?/x", "#"] * 1000
    ]
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "a", "/"),
        ("maybe", "b", None),
    ]
    classified_df = classify_urls(
        local_table(spark, list(enumerate(urls)), "page_id bigint, url string"),
        local_table(
            spark, rules * 2 + invalid_rules, "verdict string, host string, path string"
        ),
        ["bets"],
        keys_per_cascade=150,
    )
    assert collect_by_id(classified_df, *RESULT_COLUMNS) == [
        reference_verdict(url, rules, ["bets"]) for url in urls
    ]


def test_unlisted_host_generates_no_path_keys_regardless_of_rule_count(
    spark, monkeypatch
):
    key_dfs = []
    original_universe = url_filter._universe
    monkeypatch.setattr(
        url_filter,
        "_universe",
        lambda keys, listed: key_dfs.append(keys) or original_universe(keys, listed),
    )
    rules = [
        ("block", "a." * (n % 4) + f"site{n}.net", "/" + "p" * (n % 41))
        for n in range(5000)
    ]
    urls = ["http://a.a.a.unlisted.net/" + "p" * 60, "http://site4.net/pppp"]
    pages_df = local_table(spark, list(enumerate(urls)), "page_id bigint, url string")
    classified_df = classify_urls(
        pages_df, local_table(spark, rules, "verdict string, host string, path string")
    )

    assert collect_by_id(classified_df, "verdict") == ["allow", "block"]
    assert key_dfs[0].count() < 20 and {
        row.key.host for row in key_dfs[1].collect()
    } == {"site4.net"}


def test_bloom_cascade_eliminates_false_positives_and_stays_compact(spark):
    universe_df = spark.range(50_000).selectExpr(
        "string(id) AS key", "id % 100 = 0 AS is_listed"
    )
    cascade = BloomCascade.of(universe_df)
    key = col("key")
    predicates = cascade.levels[0].might_contain(key), cascade.contains(key)
    first_level_errors, cascade_errors = universe_df.agg(
        *(count_if(pred != col("is_listed")) for pred in predicates)
    ).first()

    assert first_level_errors > 0 == cascade_errors
    assert len(cascade.levels) > 2
    assert sum(len(level.bits) for level in cascade.levels) < 3 * 500
