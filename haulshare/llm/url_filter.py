"""Judging URLs by lists of rules and of blocked words, without joining the pages to the lists.

A URL gives a few keys. One pass gathers the distinct keys of the whole corpus, a Bloom filter cascade is built over
them, and the cascade then tells which of a page's keys are listed. That is done twice: for the words and the suffixes
of the host, and then for the rules that could fit the path, but only below a suffix that has any. Pages are never
shuffled, so a host with a third of them is no burden. Only built-in functions are used.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    flatten,
    from_json,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from haulshare.llm.bloom_cascade import BloomCascade
from haulshare.llm.rows import unique_column_name, settle, text_or_empty
from haulshare.session import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HOST_WORD = "[a-z0-9]+"
_BLOCKED_WORD, _HOST_WITH_RULES = "word", "host"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = (),
    *,
    keys_per_cascade: int = 4_000_000,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the ``rule`` that decides it, if any, and the ``verdict``.

    The host follows the first ``://`` and has A to Z in lower case; the path ends before ``?`` or ``#``. A URL that is
    null or has no ``://`` has both empty and is allowed. Repeated pages get equal results.

    Args:
        rules: ``host``, ``path`` and ``verdict``, which is ``allow`` or ``block``. A rule fits its host and all its
            subdomains if the URL's path starts with the rule's; a null path is empty. The longest rule wins, then the
            one with the longer host, then ``block``. Repeated rules count once. Rules without a host, with another
            verdict, or that no URL could fit are ignored.
        blocked_words: where no rule fits, a host with one of these among its runs of letters and digits is blocked.
        keys_per_cascade: about the most listed keys in one cascade, which bounds what is sent to tasks at 12 bytes
            each. If the corpus meets more, they are divided among several cascades, and each takes its own pass.
    """
    rules = _valid_rules(rules)
    host, path = (
        regexp_extract(text_or_empty(url_col), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    keys = unique_column_name(pages, "keys")
    pages = pages.withColumns({"host": _lower_ascii(host), "path": path})
    for keys_of_url, listed in _build_key_lookups(rules, blocked_words, col(keys)):
        pages = pages.withColumn(keys, keys_of_url)
        universe = settle(
            _universe(pages.select(explode_outer(keys).alias("key")).dropna(), listed)
        )
        passes = universe.filter("is_listed").count() // keys_per_cascade + 1
        for number in range(passes):
            pages = _filter_listed_keys(
                checkpoint(pages) if number else pages, keys, universe, number, passes
            )

    fitting = F.filter(keys, lambda key: key["list"] != _BLOCKED_WORD)
    best = array_max(transform(fitting, _rule_precedence))
    otherwise = when(size(keys) > 0, BLOCK).otherwise(ALLOW)
    return pages.withColumns(
        {"rule": best["rule"], "verdict": coalesce(best["verdict"], otherwise)}
    ).drop(keys)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _key(list_name: Column, host: Column, path: Column) -> Column:
    return struct(list_name.alias("list"), host.alias("host"), path.alias("path"))


def _host_key(list_name: str, name: Column) -> Column:
    return _key(lit(list_name), name, lit(""))


def _valid_rules(rules: DataFrame) -> DataFrame:
    tidy = rules.select(
        "verdict",
        _lower_ascii(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )
    return tidy.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))


def _build_key_lookups(
    rules: DataFrame, blocked_words: Sequence[str], found: Column
) -> list[tuple[Column, DataFrame]]:
    """A URL's keys and the listed ones, first for its host and then for its path. ``found`` are its listed host keys.

    Hosts and paths are cut only to the shapes that some rule has: so many labels, and below them so long a path.
    """
    shape = struct(
        "verdict",
        _count_host_labels(col("host")).alias("labels"),
        length("path").alias("length"),
    )
    listing = (
        rules.select(shape.alias("shape"))
        .distinct()
        .agg(to_json(collect_list("shape")))
        .first()[0]
    )
    shapes = from_json(
        lit(listing), "array<struct<verdict: string, labels: int, length: int>>"
    )

    def suffix(labels: Column) -> Column:
        return _host_key(
            _HOST_WITH_RULES,
            call_function("substring_index", col("host"), lit("."), -labels),
        )

    def paths(key: Column) -> Column:
        short_enough = F.filter(
            shapes, lambda shape: shape["length"] <= octet_length("path")
        )
        own = F.filter(
            short_enough,
            lambda shape: shape["labels"] == _count_host_labels(key["host"]),
        )
        cuts = transform(
            own,
            lambda shape: _key(
                shape["verdict"], key["host"], left("path", shape["length"])
            ),
        )
        return when(key["list"] == _HOST_WITH_RULES, cuts).otherwise(array(key))

    def words(names: Column) -> Column:
        return transform(names, lambda name: _host_key(_BLOCKED_WORD, name))

    suffixes = transform(array_distinct(shapes["labels"]), suffix)
    of_host = concat(suffixes, words(regexp_extract_all("host", lit(_HOST_WORD), 0)))
    names = transform(lit(list(blocked_words)).cast("array<string>"), _lower_ascii)
    blocked = rules.sparkSession.range(1).select(explode(words(names)).alias("key"))
    return [
        (
            of_host,
            blocked.union(rules.select(_host_key(_HOST_WITH_RULES, col("host")))),
        ),
        (
            flatten(transform(found, paths)),
            blocked.union(rules.select(_key(*map(col, rules.columns)))),
        ),
    ]


def _count_host_labels(host: Column) -> Column:
    return size(split(host, r"\."))


def _universe(asked: DataFrame, listed: DataFrame) -> DataFrame:
    """Every distinct key that a page asks about, and whether it is listed."""
    both = asked.withColumn("is_listed", lit(False)).union(
        listed.withColumn("is_listed", lit(True))
    )
    keys = both.groupBy("key").agg(
        F.max("is_listed").alias("is_listed"), F.min("is_listed").alias("is_unused")
    )
    return keys.filter(~col("is_unused")).drop("is_unused")


def _filter_listed_keys(
    pages: DataFrame, keys: str, universe: DataFrame, number: int, passes: int
) -> DataFrame:
    """Strike out the unlisted ones among the keys that belong to this pass."""

    def is_due(key: Column) -> Column:
        return pmod(xxhash64(key), lit(passes)) == number

    cascade = BloomCascade.of(universe.filter(is_due(col("key"))))
    return pages.withColumn(
        keys, F.filter(keys, lambda key: ~is_due(key) | cascade.contains(key))
    )


def _rule_precedence(key: Column) -> Column:
    rule = concat(key["host"], key["path"])
    return struct(
        length(rule),
        length(key["host"]),
        key["list"].alias("verdict"),
        rule.alias("rule"),
    )
