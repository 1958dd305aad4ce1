"""DuckDB reference SQL for validating the results of the Spark corpus queries. Not intended to run at scale."""

from haulshare.llm import settings

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
),
windows AS (
    SELECT *, CASE WHEN place + 34 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
starts AS (
    SELECT doc_id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS starts_repeat FROM windows
),
judged AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM starts
)
SELECT
    doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

URL_VERDICTS = rf"""
WITH rules (rule_verdict, rule_host, rule_path) AS (VALUES {", ".join(map(str, settings.URL_RULES))}),
parts AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT
    page_id, host, path, rule_host || rule_path AS rule,
    CASE
        WHEN rule_verdict IS NOT NULL THEN rule_verdict
        WHEN list_has_any(regexp_extract_all(host, '[a-z0-9]+'), {list(settings.BLOCKED_HOST_WORDS)}) THEN 'block'
        ELSE 'allow'
    END AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

TOP_COLLOCATIONS = r"""
WITH clauses AS (
    SELECT
        coalesce(lang, 'und') AS lang,
        unnest(string_split_regex(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS clause
    FROM documents
),
split AS (SELECT lang, regexp_extract_all(clause, '[^\x20\x09]+') AS words FROM clauses),
starts AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS place FROM split),
totals AS (SELECT lang, count(*) AS n FROM starts GROUP BY lang),
counts AS (
    SELECT lang, words[place : place + size - 1] AS words, count(*) AS f
    FROM starts JOIN range(1, 6) AS sizes (size) ON place + size - 1 <= len(words)
    GROUP BY ALL
    HAVING f >= 100
),
cuts AS (SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM counts),
scored AS (
    SELECT
        cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * a * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM scored
WHERE NOT EXISTS (
    FROM scored AS longer
    WHERE longer.lang = scored.lang AND longer.phrase != scored.phrase AND longer.a >= scored.a
        AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' ')
)
QUALIFY rank <= 2000
"""

# DuckDB slices strings by character, so each byte is represented as two hex digits.
REPEATED_BYTES = """
WITH spelt AS (SELECT doc_id, encode(hex(text)) AS digits, strlen(text) AS n_bytes FROM documents),
places AS (SELECT *, unnest(range(n_bytes)) AS place FROM spelt),
windows AS (
    SELECT
        doc_id, place, decode(digits[2 * place + 1 : 2 * place + 2]) AS byte,
        CASE WHEN place + 200 <= n_bytes THEN md5_number(digits[2 * place + 1 : 2 * place + 400]) END AS string
    FROM places
),
starts AS (SELECT doc_id, place, byte, count(string) OVER (PARTITION BY string) > 1 AS starts_repeat FROM windows),
judged AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS is_removed
    FROM starts
),
runs AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS starts_span
    FROM judged
)
SELECT
    doc_id, count(byte) AS n_bytes, count(byte) FILTER (is_removed) AS n_removed,
    count(byte) FILTER (starts_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""
