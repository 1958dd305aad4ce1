"""Single-pass redaction of personal data and secrets, so that masking one never prevents detection of the other."""

from pyspark.sql import DataFrame

from haulshare.llm.findings import with_findings
from haulshare.llm.personal_data import RECOGNIZERS, find_personal_data
from haulshare.llm.secret_scan import find_secrets, build_prefilter_patterns


def with_private_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add ``private_data``, the personal data and secret spans found in the original text, and ``redacted_text``.

    Rows are processed independently, without a shuffle. Null and empty texts have no findings and are left unchanged.
    """

    def find_spans(text: str) -> list[tuple]:
        return [
            finding[:3] for finding in (*find_personal_data(text), *find_secrets(text))
        ]

    prefilter_patterns = [
        *(recognizer.hint for recognizer in RECOGNIZERS),
        *build_prefilter_patterns(),
    ]
    return with_findings(
        docs, "private_data", find_spans, {}, prefilter_patterns, text_col
    )
