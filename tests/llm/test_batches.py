"""Test that the Arrow batch size limit bounds task memory without affecting results."""

import pytest

from haulshare.llm.batches import BATCH_BYTES, BATCH_LIMIT_KEY, limit_arrow_batch_size
from haulshare.llm.simhash import near_duplicate_groups
from haulshare.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import collect_by_id, make_documents, generate_words
from tests.support import session_settings


@pytest.fixture
def one_row_batches(spark):
    with session_settings(spark, {BATCH_LIMIT_KEY: "1"}):
        yield


def test_limits_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (batch.from_pydict({"size": [batch.nbytes]}) for batch in batches)

    spark.conf.unset(BATCH_LIMIT_KEY)
    limit_arrow_batch_size(spark)
    texts = spark.range(200, numPartitions=1).selectExpr(
        "rpad(id, 100000, 'x') AS text"
    )
    batch_sizes = [
        row.size for row in texts.mapInArrow(get_batch_sizes, "size bigint").collect()
    ]

    assert sum(batch_sizes) >= 200 * 100_000
    assert max(batch_sizes) <= BATCH_BYTES + 200_000


def test_preserves_configured_batch_limit(spark, one_row_batches):
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_LIMIT_KEY) == "1"


def test_detects_duplicates_across_batches(spark, one_row_batches):
    docs = make_documents(
        spark, [" ".join(generate_words(i % 4, 40)) for i in range(7)]
    )
    assert collect_by_id(remove_repeated_passages(docs), "n_removed") == [
        40,
        40,
        40,
        0,
        40,
        40,
        40,
    ]
    assert collect_by_id(near_duplicate_groups(docs), "component_id") == [
        0,
        1,
        2,
        3,
        0,
        1,
        2,
    ]
