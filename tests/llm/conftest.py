"""Shared corpus fixtures."""

from pathlib import Path

import pytest

from haulshare.llm.corpus import COLUMNS
from tests.llm.support import EDGE_CASE_TEXTS, write_corpus
from tests.support import read_rows

EDGE_CASE_URLS = [
    None,
    "",
    "no scheme/net/",
    "://",
    "HTTP://WWW.Example.NET/en/x?u=http://a.org/fr/",
    "a://É.net/\n#",
]


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A sample corpus with edge-case rows added to every table."""
    tables = {
        name: [
            [row[column] for column in columns]
            for row in read_rows(data_root / "sf0.01", name)
        ]
        for name, columns in COLUMNS.items()
    }
    for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2, start=10**12):
        tables["documents"].append([doc_id, text, None, None, None])
        tables["labels"].append([doc_id, None])
    tables["pages"] += [[-i, url] for i, url in enumerate(EDGE_CASE_URLS, start=1)]
    tables["benchmark"] += [tables["benchmark"][0], [-1, None], [-2, ""], [-3, "the"]]
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir: str) -> list[str | None]:
    """The document texts in ``corpus_dir``, ordered by ``doc_id``."""
    return [
        row["text"]
        for row in sorted(
            read_rows(corpus_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
