"""Match many regular expressions against a dictionary of distinct values, evaluating each at most once per value.

User-supplied patterns can backtrack, so candidates are prefiltered. A pattern's literal text yields trigrams that
every match must contain, one set per alternative. An equi-join on trigrams finds the values that contain a complete
set, and only these are searched (Cox, "Regular Expression Matching with a Trigram Index", 2012). A pattern with no
trigrams is assigned the empty trigram, which matches every value.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    split,
    transform,
    translate,
    try_reflect,
    when,
)

from haulshare.operators.frames import where_computed

# Case-insensitive, Unicode-aware, and with line feed as the only line terminator.
SEARCH_FLAGS = "(?iUd)"

# Case-folding table for every character that matches a lower-case ASCII letter case-insensitively.
_CASE_VARIANTS = (
    ascii_uppercase
    + "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{LATIN SMALL LETTER DOTLESS I}"
)
_CASE_VARIANTS += "\N{KELVIN SIGN}\N{LATIN SMALL LETTER LONG S}"
_FOLDED = ascii_lowercase + "iiks"
_TRIGRAM = r"(?=([a-z0-9 /-]{3}))"

# Syntax that guarantees no literal text: simple escapes, character classes, groups and quantified atoms.
_NON_LITERAL_ATOM = (
    r"\\[^A-Za-z0-9]|\\[bBdDsSwWAZz]|\[[^\[\]\\]++\]|\((?!\?)[^()\[\]\\]*+\)"
)
_QUANTIFIER = r"(?:[*+?]|\{[0-9]++(?:,[0-9]*+)?\})[?+]?"
_NON_LITERAL_OR_QUANTIFIED = (
    rf"(?:{_NON_LITERAL_ATOM})(?:{_QUANTIFIER})?|[^|]{_QUANTIFIER}"
)
# Patterns with any other syntax, such as flags or nested groups, are not parsed for trigrams.
_SUPPORTED_SYNTAX = (
    rf"\A(?:(?:{_NON_LITERAL_ATOM}|[^\\\[\](){{}}|*+?])(?:{_QUANTIFIER})?|\|)*+\z"
)


def is_valid(pattern: Column) -> Column:
    """Return whether the pattern compiles as a Java regular expression."""
    compiled = try_reflect(
        lit("java.util.regex.Pattern"),
        lit("compile"),
        concat(lit(SEARCH_FLAGS), pattern),
    )
    return compiled.isNotNull()


def contains(value: Column, pattern: Column) -> Column:
    """Return whether a valid pattern matches anywhere in the value, ignoring case."""
    return rlike(value, concat(lit(SEARCH_FLAGS), pattern))


def find_matches(values: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the rows from ``find_candidates`` whose pattern matches the value."""
    return where_computed(
        find_candidates(values, patterns), contains(col("value"), col("pattern"))
    )


def find_candidates(values: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return distinct (``field``, ``value``, ``pattern``) rows that could match. Inputs may contain duplicates."""
    trigrams = explode(array_append(_extract_trigrams(col("value")), "")).alias(
        "trigram"
    )
    trigram_index = (
        values.select("field", "value").dropna().distinct().select("*", trigrams)
    )
    required = explode(required_trigrams(col("pattern"))).alias("required")
    trigram_sets = patterns.select("field", "pattern", required).distinct()
    return (
        trigram_index.join(
            trigram_sets.withColumn("trigram", explode("required")),
            ["field", "trigram"],
        )
        .groupBy("field", "value", "pattern", "required")
        .count()
        .filter("count = size(required)")
        .select("field", "value", "pattern")
        .distinct()
    )


def required_trigrams(pattern: Column) -> Column:
    """Return an array of trigram sets such that every matching value contains at least one complete set."""
    literal_text = when(
        pattern.rlike(_SUPPORTED_SYNTAX),
        regexp_replace(pattern, _NON_LITERAL_OR_QUANTIFIED, "."),
    ).otherwise("")

    def get_trigram_set(text: Column) -> Column:
        return when(
            size(_extract_trigrams(text)) > 0, _extract_trigrams(text)
        ).otherwise(array(lit("")))

    return transform(split(literal_text, r"\|"), get_trigram_set)


def _extract_trigrams(text: Column) -> Column:
    return array_distinct(
        regexp_extract_all(translate(text, _CASE_VARIANTS, _FOLDED), lit(_TRIGRAM), 1)
    )
