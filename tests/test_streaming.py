"""Test streaming jobs against hand-computed results. Each job fails once after storing a batch to force its replay."""

import math
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from haulshare.errors import InputError
from haulshare.functions.months import MONTH_NAMES
from haulshare.operators.frames import as_doubles
from haulshare.sources.fleet import Fleet
from haulshare.streaming import charges
from haulshare.streaming.job import watch_folder
from haulshare.streaming.registry_files import RegistryIngest
from tests.support import (
    SAMPLE_TIMESTAMP,
    make_arrow_table,
    assert_same_rows,
    make_ledger_rows,
    make_workbook,
    write_tables,
)

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
OUT_OF_ORDER_CHARGES = make_ledger_rows(
    [
        {
            "transaction_amount": "70",
            "equipment_value": "1000",
            "entry_type": "first by sequence",
        },
        {"transaction_amount": "20", "entry_type": "first to arrive"},
        {"transaction_amount": "5", "month_label": "Dezembro/2024"},
        {"transaction_amount": "1", "month_label": "sem data"},
    ]
)


@pytest.fixture
def run(spark, tmp_path):
    def run_with_restart(
        job_class, job_args, first_batch, second_batch, table="charge_ledger"
    ):
        class FailingJob(job_class):
            def store(self, batch, batch_id):
                super().store(batch, batch_id)
                raise OSError("stopped")

        source_dir = tmp_path / "inbox"
        job_dir = str(tmp_path / "job")
        source_dir.mkdir()
        pq.write_table(
            make_arrow_table(table, first_batch), source_dir / "first.parquet"
        )
        with pytest.raises(StreamingQueryException, match="stopped"):
            FailingJob(spark, job_dir, *job_args).catch_up(
                watch_folder(spark, str(source_dir), table)
            )

        pq.write_table(
            make_arrow_table(table, second_batch), source_dir / "second.parquet"
        )
        job = job_class(spark, job_dir, *job_args)
        job.catch_up(watch_folder(spark, str(source_dir), table))
        return job

    return run_with_restart


@pytest.fixture
def registry(spark, tmp_path):
    sheets = [(1, "a.xlsx", "a", ["Placa", "FIPE"], SAMPLE_TIMESTAMP)]
    input_dir = write_tables(
        tmp_path / "input",
        registry_sheets=sheets,
        registry_rows=[(1, 2, ["AAA1111", "900000"])],
    )
    return Fleet(spark, input_dir).registry().checkpoint()


def test_ledger_ingest_routes_each_charge_exactly_once(run):
    rows = make_ledger_rows([{}, {"month_label": "N/A"}, {}, {"month_label": None}])
    job = run(charges.LedgerIngest, [], rows[:2], rows[2:])

    targets_df = job.read().select("row_seq", "target")
    assert_same_rows(
        targets_df, [(1, "main"), (2, "no_month"), (3, "main"), (4, "no_month")]
    )


def test_first_attributes_use_sequence_order_and_late_value_overrides_registry(
    run, registry
):
    job = run(
        charges.AssetMonths,
        [registry],
        OUT_OF_ORDER_CHARGES[1:],
        OUT_OF_ORDER_CHARGES[:1],
    )

    assert_same_rows(
        job.read().select(
            "month_label", "current_payment", "equipment_value", "entry_type"
        ),
        [
            ("Janeiro/2025", 90, 1000, "first by sequence"),
            ("Dezembro/2024", 5, 1000, "Desconhecido"),
            ("sem data", 1, 1000, "Desconhecido"),
        ],
    )


def test_late_lower_value_updates_tier_of_past_months(run, registry):
    job = run(
        charges.TierRevenue,
        [registry],
        OUT_OF_ORDER_CHARGES[1:],
        OUT_OF_ORDER_CHARGES[:1],
    )

    assert_same_rows(
        as_doubles(job.read()),
        [
            ("Janeiro/2025", "Até R$ 300k", 1, 90.0, 80.0, 1, 0),
            ("Dezembro/2024", "Até R$ 300k", 1, 5.0, 80.0, 0, 1),
        ],
    )


def test_daily_postings_deduplicates_charges_across_batches(run):
    on_time = {
        "transaction_amount": "10",
        "fund": "FAP",
        "posted_at": datetime(2025, 1, 31, 23, 59, tzinfo=UTC),
    }
    near_duplicate = on_time | {
        "posted_at": on_time["posted_at"] + timedelta(microseconds=1)
    }
    late = {"transaction_amount": "3", "posted_at": datetime(2025, 2, 1, tzinfo=UTC)}
    rows = make_ledger_rows(
        [on_time, on_time, late, {}, on_time, near_duplicate, late, late | {"fund": ""}]
    )

    job = run(charges.DailyPostings, [], rows[:4], rows[4:])

    expected = [
        (date(2025, 1, 31), "FAP", 2, 20.0, 0),
        (date(2025, 2, 1), "OTHER", 2, 6.0, 2),
    ]
    assert_same_rows(as_doubles(job.read()), expected)


def test_outlier_alerts_use_historical_iqr_fences(spark, run, tmp_path):
    history = make_ledger_rows(
        {"transaction_amount": amount} for amount in ("10", "11", "12", "13", "100")
    )
    outlier = {"transaction_amount": "17", "posted_at": NEW_YEAR}
    no_alert_overrides = [
        {"transaction_amount": "16"},
        {"transaction_amount": "n/d"},
        {"fund": "DPA"},
        {"posted_at": SAMPLE_TIMESTAMP},
    ]
    rows = make_ledger_rows(
        [outlier, *(outlier | override for override in no_alert_overrides), outlier]
    )
    ledger_df = Fleet(
        spark, write_tables(tmp_path / "input", charge_ledger=history)
    ).ledger()

    job = run(charges.OutlierAlerts, [ledger_df, NEW_YEAR], rows[:2], rows[2:])

    assert_same_rows(
        job.read().select("row_seq", "lower_fence", "upper_fence"),
        [(1, 8, 16), (6, 8, 16)],
    )


def test_rolling_fence_quartiles_are_within_one_percent_rank_error(run):
    rng = random.Random(3)
    row_counts = {
        date(2023, 1, 1): 3,
        date(2023, 12, 1): 30_000,
        date(2024, 1, 1): 9_000,
        date(2024, 12, 1): 40,
    }
    amounts = {
        month: [round(rng.lognormvariate(n % 7, 1), 2) for _ in range(n)]
        for month, n in row_counts.items()
    }
    rows = [
        {
            "month_label": f"{MONTH_NAMES[month.month - 1]}/{month.year}",
            "transaction_amount": str(amount),
        }
        for month in row_counts
        for amount in amounts[month]
    ]
    rows += [
        {"transaction_amount": "n/d"},
        {"month_label": "2024-01", "transaction_amount": "1"},
    ] * 4
    rows = make_ledger_rows(
        rng.sample(rows, len(rows))
        + [{"fund": "too small", "transaction_amount": "1"}] * 3
    )

    job = run(charges.RollingFences, [], rows[:15_000], rows[15_000:])

    january, december, next_january, next_december = row_counts
    windows = {december: [january, december], next_january: [december, next_january]}
    windows[next_december] = [next_january, next_december]
    results = [(row, windows.pop(row.month_start)) for row in job.read().collect()]
    results.append(
        (
            job.fences_of([date(2023, 12, 24), next_december]).first(),
            [december, next_december],
        )
    )
    assert not windows
    for row, months in results:
        sorted_amounts = sorted(amount for month in months for amount in amounts[month])
        assert (row.fund, row.charges) == (None, len(sorted_amounts))
        for quantile, estimate in ((0.25, row.q1), (0.75, row.q3)):
            assert (
                sorted_amounts[math.floor((quantile - 0.01) * len(sorted_amounts))]
                <= estimate
            )
            assert (
                estimate
                <= sorted_amounts[math.ceil((quantile + 0.01) * len(sorted_amounts))]
            )
        margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (row.q1 - margin, row.q3 + margin)


def test_registry_ingest_deduplicates_redelivered_workbooks(run):
    def make_source_file(name, content):
        return f"Base_Veiculos_Unificada_{name}.xlsx", SAMPLE_TIMESTAMP, content

    values_file = make_source_file(
        "values",
        make_workbook(
            {"a": [["Placa", "FIPE"], ["A", 5], ["a", 7], ["TOTAL", 12]], "b": [["x"]]}
        ),
    )
    years_file = make_source_file(
        "years",
        make_workbook(
            {"a": [["FIPE", "Ano Modelo", "PLACA"], [6, 2020, "A"], [0, None, "B"]]}
        ),
    )
    corrupt_file = make_source_file(
        "broken", b"Made up for the test: this is no workbook."
    )

    job = run(
        RegistryIngest,
        [],
        [values_file, values_file, corrupt_file],
        [values_file, years_file, corrupt_file],
        "source_files",
    )

    assert_same_rows(job.read(), [("A", 7, None, 2020.0, 2)])
    assert_same_rows(
        job.skipped.read().select("file_path", "sheet_name"),
        [(corrupt_file[0], None), (values_file[0], "b")],
    )


def test_missing_folder_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="folder to watch is absent"):
        watch_folder(spark, str(tmp_path / "absent"), "charge_ledger")


def test_ledger_ingest_writes_both_tables_without_sorting(spark, tmp_path, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_save = DataFrameWriter.save
    writer_limits = []

    def record_writer_limit(writer, path):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", record_writer_limit)
    ledger = make_ledger_rows(
        {"month_label": label} for label in ["Maio/2024", None] * 3
    )
    job = charges.LedgerIngest(spark, f"{tmp_path}/job")
    job.store(
        Fleet(spark, write_tables(tmp_path / "in", charge_ledger=ledger)).table(
            "charge_ledger"
        ),
        0,
    )

    assert writer_limits == [3] and spark.conf.get(conf_key, None) is None
    assert_same_rows(
        job.read().select("month_label", "target"),
        [("Maio/2024", "main"), (None, "no_month")] * 3,
    )
