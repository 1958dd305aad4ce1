"""Shared helpers for the PII and secret scanners: collect matched spans and redact them from the text."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from haulshare.llm.batches import apply_text_udf
from haulshare.llm.rows import column, unique_column_name
from haulshare.session import register_module_by_value

register_module_by_value(__name__)


def with_findings(
    docs: DataFrame,
    output_col: str,
    detector: Callable[[str], Sequence[tuple]],
    extra_fields: Mapping[str, pa.DataType],
    prefilter_patterns: Iterable[str],
    text_col: str,
) -> DataFrame:
    """Add ``output_col``, an array of the findings that ``detector`` reports for each text, and ``redacted_text``.

    Args:
        detector: returns tuples of kind, start, end and then ``extra_fields``, with offsets in code points.
        prefilter_patterns: RE2 patterns. Every text with a finding must match at least one; texts that match none are
            never converted to Python objects.
    """
    finding_type = pa.struct(
        {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), **extra_fields}
    )
    result_type = pa.struct(
        {"findings": pa.list_(finding_type), "redacted": pa.string()}
    )
    prefilter_regex = "|".join(
        f"(?:{pattern})" for pattern in dict.fromkeys(prefilter_patterns)
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [([], None)] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts.cast(pa.large_binary()), prefilter_regex)
        ).to_pylist():
            text = texts[row].as_py()
            if findings := detector(text):
                results[row] = (findings, redact(text, findings))
        return pa.array(results, result_type)

    scan_col = unique_column_name(docs, "scanned")
    redacted = coalesce(col(scan_col)["redacted"], column(text_col))
    docs = docs.withColumn(scan_col, apply_text_udf(scan_batch, result_type, text_col))
    return docs.withColumns(
        {output_col: col(scan_col)["findings"], "redacted_text": redacted}
    ).drop(scan_col)


def redact(text: str, findings: Iterable[tuple]) -> str:
    """Replace each span with a tag for its kind, e.g. ``<EMAIL>``. Overlaps use the earliest, then longest, span's tag."""
    parts, position = [], 0
    for kind, start, end, *_ in sorted(
        findings, key=lambda finding: (finding[1], -finding[2])
    ):
        if start >= position:
            parts += [text[position:start], f"<{kind.upper()}>"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
