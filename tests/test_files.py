"""Tests for raw file discovery, decoding and ingestion. All malformed files here are synthetic."""

import csv
import io
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from haulshare.errors import InputError
from haulshare.jobs import file_load
from haulshare.jobs.report_run import run_ledger_report
from haulshare.jobs.resumable_load import ResumableLoad
from haulshare.operators.frames import as_doubles, local_table
from haulshare.operators.ledger import (
    CHARGE_COLUMNS,
    HEADERS,
    column_positions,
    conform,
)
from haulshare.plans import files as plans
from haulshare.sources import decoding, drop_folder, large_csv
from haulshare.sources.tables import Table
from tests.support import (
    SAMPLE_TIMESTAMP,
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
    session_settings,
    source_files,
    run_reference_sql,
    make_workbook,
    write_tables,
)

LEDGER = "Rateios_Consolidado"
REGISTRY = "Base_Veiculos_Unificada"
BROKEN_SHEET = '<row><c t="inlineStr"><is><t>Placa</t></is></c></row><row><c><v>1</v></c></row><row><c'
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "1000"}
MANY_RECORDS = b"PLACA,Modelo,VALOR\n" + b"AAA,plain,1\n" * 300

DROP_FOLDER_FILES = {
    f"a/{LEDGER}.csv": b"PLACA,VALOR\nAAA,1\nAAA,1\n",
    f"b/{LEDGER}.csv": b"PLACA\n",
    f"c/{LEDGER}.csv": b"PLACA\nAAA,too long\n",
    f"d/{LEDGER}.xlsx": make_workbook(
        {"MASTER_DATA": [["PLACA"], ["BBB"]], "other": BROKEN_SHEET}
    ),
    f"{REGISTRY}_1.xlsx": make_workbook(
        {"good": [["Placa"], ["AAA"], ["BBB"]], "bad": BROKEN_SHEET}
    ),
    f"{REGISTRY}_2.xlsx": make_workbook({"bad": BROKEN_SHEET}),
    f"{REGISTRY}_3.xlsx": make_workbook({"empty": [], "bad": BROKEN_SHEET}),
    "notes.txt": b"",
}
EXPECTED_OUTCOMES = [
    ("loaded", 2),
    ("loaded", 0),
    ("failed", 0),
    ("loaded", 1),
    ("partial", 2),
    ("failed", 0),
    ("partial", 0),
]


def decode_files(spark, files):
    return drop_folder.DecodedFiles(source_files(spark, files))


def to_csv_bytes(rows, **dialect):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode()


def generate_messy_csv(seed, num_records=400):
    """Return a ledger CSV with stray quotes and long quoted fields, plus the expected rows from csv.reader."""
    models = [
        'aro 22"',
        'a""b',
        '"x,""y"""',
        '"two\r\nlines, 20"" rim"',
        '"Baú"s',
        '"' + "line\n" * 700 + '"',
        "plain",
    ]
    sampled_models = random.Random(seed).choices(
        models, [9, 9, 9, 9, 9, 1, 9], k=num_records
    )
    text = "Modelo,VALOR\r\n" + "".join(
        f"{model},{n}\r\n" + "\n" * (n % 2) for n, model in enumerate(sampled_models)
    )
    _, *rows = filter(None, csv.reader(io.StringIO(text, newline="")))
    return text.encode("utf-8-sig"), [
        (row_no, model, int(amount)) for row_no, (model, amount) in enumerate(rows, 1)
    ]


def test_assigns_roles_by_file_name_pattern(spark):
    roles = {
        f"x_{REGISTRY}_2.xlsx": "registry",
        f"backup_unused_1/x_{REGISTRY}.xlsx": "registry",
        f"a/b/RELATÓRIO DE VEÍCULOS ATIVOS [1] 100% + {LEDGER}.xlsx": "registry",
        f"a\nb/{LEDGER}.csv": "ledger_csv",
        f"{LEDGER}_2.xlsx": "ledger_workbook",
        f"a/{REGISTRY}.xlsx": "ignored",
        f"backup_unused/a/x_{REGISTRY}.xlsx": "ignored",
        f"{REGISTRY}.xlsx.bak": "ignored",
        f"{LEDGER}.csv\n": "ignored",
        f"{LEDGER}/a.csv": "ignored",
        f"{LEDGER}_csv": "ignored",
        "relatório de veículos ativos.xlsx": "ignored",
    }
    files_df = source_files(spark, dict.fromkeys(roles, b"abc"))

    assert_same_rows(
        drop_folder.discover_files(files_df.union(files_df)),
        [(path, role, 3) for path, role in roles.items()],
    )
    assert (
        drop_folder.discover_files(files_df, {"registry": ["*.bak"]})
        .filter("role = 'registry'")
        .count()
        == 1
    )


def test_maps_csv_columns_by_file_header(spark):
    content = '\r\nLICENSE_PLATE,PLACA,MONTH,marca,Modelo\r\n a ,b,2025-01-01,x,"1,""2""\r\n3"\r\n\r\nshort\r\n""'
    ledger_df = decode_files(
        spark, {f"{LEDGER}.csv": content.encode("utf-8-sig")}
    ).ledger_rows()

    columns = "row_no month_label license_plate equipment_type equipment_brand equipment_model fund"
    assert_same_rows(
        ledger_df.select(*columns.split()),
        [
            (1, "Unknown", "A", "UNKNOWN", "Unknown", '1,"2"\r\n3', None),
            (2, "Unknown", "SHORT", "UNKNOWN", "Unknown", "Desconhecido", None),
            (3, "Unknown", "NAN", "UNKNOWN", "Unknown", "Desconhecido", None),
        ],
    )


def test_malformed_ledger_file_is_fully_rejected_and_quarantined(spark, tmp_path):
    valid_workbook = make_workbook({"MASTER_DATA": [["PLACA"], ["A"]]})
    error_cases = {
        "1.csv": (b"", "empty"),
        "2.csv": ("PLACA\nA\nCaminhão\n".encode("latin-1"), "utf-8"),
        "3.csv": (b'PLACA\nA\n"B\nC\n', "inside quotes"),
        "4.csv": (b"PLACA\nA\nB,\n", "longer than the header"),
        "5.xlsx": (valid_workbook[:200], "unreadable workbook"),
        "6.xlsx": (
            make_workbook({"Master_Data": [["PLACA"], ["A"]]}),
            "no sheet named MASTER_DATA",
        ),
        "7.xlsx": (make_workbook({"MASTER_DATA": BROKEN_SHEET}), "broken sheet"),
        "8.xlsx": (
            make_workbook({"MASTER_DATA": '<row r="2"><c t="s"><v>3</v></c></row>'}),
            "broken sheet",
        ),
    }
    files = {LEDGER + name: content for name, (content, _) in error_cases.items()} | {
        f"{LEDGER}.xlsx": valid_workbook
    }

    loaded_df = file_load.ingest_ledgers(source_files(spark, files), str(tmp_path))

    assert loaded_df.select("file_path", "row_no").collect() == [(f"{LEDGER}.xlsx", 2)]
    reasons = {
        row.file_path: row.reason
        for row in Table(spark, f"{tmp_path}/quarantine").read().collect()
    }
    assert len(reasons) == len(error_cases)
    for name, (_, reason) in error_cases.items():
        assert reason in reasons[LEDGER + name]


def test_decodes_all_workbook_cell_types_as_strings(spark):
    shared_strings = "<si><r><t> Pla</t></r><r><t>ca </t></r><rPh><t>hint</t></rPh></si><si><t>a_x000D_b</t></si><si><t/></si>"
    sheet = """
        <row r="1"><c r="B1" t="s"><v>0</v></c></row>
        <row r="2"><c r="A2" t="s"><v>2</v></c></row>
        <row r="5">
            <c r="A5"><v>2.50E3</v></c><c r="C5" t="b"><v>0</v></c><c t="e"><v>#N/A</v></c>
            <c t="str"><f>A1</f><v>NULL</v></c><c t="s"><v>1</v></c><c r="AA5"/>
        </row>"""
    content = make_workbook(
        {"Cavalos & Carretas": sheet, "headless": [[], [None, "x"]], "empty": []},
        shared_strings,
    )

    assert_same_rows(
        decode_files(spark, {f"{REGISTRY}.xlsx": content})
        .registry_rows()
        .drop("file_path"),
        [
            (
                "Cavalos & Carretas",
                5,
                [None, " Placa "],
                ["2.50E3", None, "FALSE", "#N/A", "NULL", "a\rb"],
            ),
            ("headless", 2, [], [None, "x"]),
        ],
    )


def test_asset_months_from_raw_files_match_reference_sql(spark, data_root, tmp_path):
    tables_dir = data_root / "sf0.001"
    drop_dir = tmp_path / "drop [1]"
    (drop_dir / "filial + 100%").mkdir(parents=True)
    charges = sorted(
        read_rows(tables_dir, "charge_ledger"), key=lambda charge: charge["row_seq"]
    )
    for part in range(4):
        columns = random.Random(part).sample(CHARGE_COLUMNS, len(CHARGE_COLUMNS))
        chunk = charges[len(charges) * part // 4 : len(charges) * (part + 1) // 4]
        rows = [
            [HEADERS[name][-(part // 2)] for name in columns],
            *([row[name] for name in columns] for row in chunk),
        ]
        suffix, content = (
            ("csv", to_csv_bytes(rows))
            if part % 2
            else ("xlsx", make_workbook({"MASTER_DATA": rows}))
        )
        (drop_dir / "filial + 100%" / f"{LEDGER}_{part}.{suffix}").write_bytes(content)
    sheets = {
        str(sheet["sheet_id"]): [sheet["headers"] or []]
        for sheet in read_rows(tables_dir, "registry_sheets")
    }
    for row in read_rows(tables_dir, "registry_rows"):
        sheets[str(row["sheet_id"])].append(row["cells"])
    (drop_dir / f"{REGISTRY}.xlsx").write_bytes(make_workbook(sheets))

    asset_months_df = file_load.load_folder(
        spark, str(drop_dir), str(tmp_path / "out [2]"), as_of_year=2025
    )

    assert_same_rows(
        as_doubles(asset_months_df),
        run_reference_sql(str(tables_dir), "asset_month_build"),
    )


def test_load_folder_handles_hidden_empty_and_oversized_files(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    raw_files = {
        f"_{LEDGER}.csv": b"PLACA,VALOR\nA,1\n",
        f"_2024/.old/.{LEDGER}.csv": b"PLACA,VALOR\nB,2\n",
        f"replaced_{LEDGER}.csv": b"PLACA,VALOR\nC,3\n",
        f"large_{LEDGER}.csv": MANY_RECORDS,
        f"backup_unused/_{REGISTRY}.xlsx": make_workbook(
            {"a": [["Placa", "FIPE"], ["A", 5000]]}
        ),
        f"empty_{LEDGER}.csv": b"",
        "notes.txt": b"",
        f"large_{LEDGER}.xlsx": make_workbook(
            {"MASTER_DATA": [["PLACA"], *[["E"]] * 100]}
        ),
    }
    for path, content in raw_files.items():
        (drop_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (drop_dir / path).write_bytes(content)
    source_file_rows = [
        (f"{name}_{LEDGER}.csv", SAMPLE_TIMESTAMP, b"PLACA,VALOR\nD,4\n")
        for name in ("packed", "replaced")
    ]
    write_tables(drop_dir, source_files=source_file_rows)

    with session_settings(
        spark, SMALL_SPLITS_CONF | {"spark.sql.sources.binaryFile.maxLength": "3000"}
    ):
        asset_months_df = file_load.load_folder(
            spark, str(drop_dir), str(tmp_path / "out")
        )

    expected = [
        ("A", 1, 5000),
        ("AAA", 300, 0),
        ("B", 2, 0),
        ("C", 3, 0),
        ("D", 4, 0),
        ("E", 0, 0),
    ]
    assert (
        collect_sorted_rows(
            asset_months_df.select(
                "license_plate", "current_payment", "equipment_value"
            )
        )
        == expected
    )
    quarantine_df = Table(spark, f"{tmp_path}/out/quarantine").read()
    [quarantined_row] = quarantine_df.collect()
    assert (
        quarantined_row.file_path == f"empty_{LEDGER}.csv"
        and "is empty" in quarantined_row.reason
    )
    discovered_paths = {
        row.file_path
        for row in plans.source_file_discovery(spark, str(drop_dir)).collect()
    }
    assert discovered_paths == {*raw_files, f"packed_{LEDGER}.csv"}


def test_csv_files_read_in_blocks_load_or_fail_atomically(spark, tmp_path):
    content, expected = generate_messy_csv(1)
    error_cases = {
        "longer than the header": b"a,1,2\n",
        "utf-8": b"Ba\xfa,1\n",
        "inside quotes": b'"a\n' + b"b,1\n" * 900,
    }
    (tmp_path / f"{LEDGER}.csv").write_bytes(content)
    for reason, malformed_tail in error_cases.items():
        (tmp_path / f"{LEDGER}{reason}.csv").write_bytes(content + malformed_tail)

    with session_settings(spark, SMALL_SPLITS_CONF):
        decoded = drop_folder.DecodedFiles(drop_folder.read_files(spark, str(tmp_path)))

    ledger_df = decoded.ledger_rows().select(
        "row_no", "equipment_model", "transaction_amount"
    )
    assert sorted(ledger_df.collect()) == expected
    errors = decoded.problems().collect()
    assert len(errors) == len(error_cases)
    assert all(
        row.file_path.removeprefix(LEDGER).removesuffix(".csv") in row.reason
        for row in errors
    )


def test_csv_with_stray_quotes_loads_fully_from_binary_column_and_across_splits(
    spark, tmp_path
):
    content, expected = generate_messy_csv(2)
    (tmp_path / "ledger.csv").write_bytes(content)
    with session_settings(spark, SMALL_SPLITS_CONF):
        consolidated_df = file_load.load_consolidated_csv(
            spark, str(tmp_path / "ledger.csv"), str(tmp_path / "out")
        )
    decoded_df = decode_files(spark, {f"{LEDGER}.csv": content}).ledger_rows()

    assert (
        sorted(
            consolidated_df.select(
                "record_no", "equipment_model", "transaction_amount"
            ).collect()
        )
        == expected
    )
    assert (
        sorted(
            decoded_df.select(
                "row_no", "equipment_model", "transaction_amount"
            ).collect()
        )
        == expected
    )


def test_sample_csv_parsing_matches_python_csv_reader(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    expected = []
    invalid_paths = set()
    files = {
        file["file_path"]: file["file_bytes"]
        for file in read_rows(input_dir, "source_files")
    }
    for path in filter(re.compile(rf"{LEDGER}[^/]*\.csv\Z").search, files):
        text = files[path].decode("utf-8-sig", errors="surrogateescape")
        *records, sentinel = filter(
            None, csv.reader(io.StringIO(f"{text}\nend", newline=""))
        )
        is_utf8 = not re.search(r"[\udc80-\udcff]", text)
        if not (is_utf8 and records and sentinel == ["end"]) or max(
            map(len, records)
        ) > len(records[0]):
            invalid_paths.add(path)
        else:
            expected += [
                (path, row_no, records[0], cells)
                for row_no, cells in enumerate(records[1:], start=1)
            ]
    reference_df = local_table(
        spark,
        expected,
        "file_path string, row_no bigint, headers array<string>, cells array<string>",
    )

    decoded = drop_folder.DecodedFiles(
        drop_folder.read_files(spark, input_dir), [drop_folder.LEDGER_CSV]
    )

    assert (
        invalid_paths
        and {row.file_path for row in decoded.problems().collect()} == invalid_paths
    )
    with_layout_df = reference_df.withColumn("layout", column_positions())
    assert_same_rows(
        decoded.ledger_rows(), conform(with_layout_df, ["file_path", "row_no"])
    )


def test_resumed_load_matches_uninterrupted_load(spark, sample_dir):
    expected_counts = {}
    for ingest in (
        plans.ledger_csv_ingest,
        plans.ledger_workbook_ingest,
        plans.registry_workbook_ingest,
    ):
        expected_counts |= dict(
            ingest(spark, sample_dir).groupBy("file_path").count().collect()
        )
    quarantined_paths = {
        row.file_path
        for row in plans.source_file_quarantine(spark, sample_dir).collect()
    }
    log = plans.resumable_file_load(spark, sample_dir).collect()

    expected_files_df = (
        plans.source_file_discovery(spark, sample_dir)
        .filter("role != 'ignored'")
        .select("file_path", "role")
    )
    assert_same_rows([row[:2] for row in log], expected_files_df)
    assert {
        row.file_path: row.stored_rows for row in log if row.stored_rows
    } == expected_counts
    assert {row.file_path for row in log if row.status != "loaded"} == quarantined_paths


def test_load_resumes_without_duplicates_after_crash_between_table_writes(
    spark, tmp_path, monkeypatch
):
    def crash(*_):
        raise OSError("stopped")

    first_batch_df = source_files(spark, dict(list(DROP_FOLDER_FILES.items())[:5]))
    files_df = source_files(spark, DROP_FOLDER_FILES)
    failing_load = ResumableLoad(spark, str(tmp_path))
    monkeypatch.setattr(failing_load.log, "append", crash)
    with pytest.raises(OSError, match="stopped"):
        failing_load.run(first_batch_df)

    load = ResumableLoad(spark, str(tmp_path))
    log = load.run(files_df.union(files_df)).collect()

    assert {row.file_path: (row.status, row.stored_rows) for row in log} == dict(
        zip(DROP_FOLDER_FILES, EXPECTED_OUTCOMES, strict=False)
    )
    assert all((row.reason is None) == (row.status == "loaded") for row in log)
    assert (load.ledger.read().count(), load.registry_rows.read().count()) == (3, 2)

    paths_before = set(tmp_path.rglob("*"))
    assert_same_rows(load.run(files_df), log)
    assert set(tmp_path.rglob("*")) == paths_before


def test_retries_corrected_file_and_builds_report_from_loaded_tables(spark, tmp_path):
    header = b"MONTH_LABEL,PLACA,VALOR\n"
    files = {
        f"a/{LEDGER}.csv": header + b"Maio/2025,A,1,5\n",
        f"b/{LEDGER}.csv": header + b"Maio/2025,B,20\n",
        f"{REGISTRY}.xlsx": make_workbook({"a": [["Placa", "FIPE"], ["A", 400000]]}),
    }
    ResumableLoad(spark, str(tmp_path)).run(source_files(spark, files))
    files[f"a/{LEDGER}.csv"] = header + b"Maio/2025,A,1.50\n"
    log_df = ResumableLoad(spark, str(tmp_path)).run(source_files(spark, files))
    manifest_df = run_ledger_report(spark, str(tmp_path), f"{tmp_path}/report")
    totals = dict(manifest_df.select("output_name", "control_total").collect())

    assert (
        collect_sorted_rows(log_df.select("status", "stored_rows"))
        == [("loaded", 1)] * 3
    )
    assert (
        totals["headline_summary"],
        totals["tier_distribution"],
        totals["detail_table"],
    ) == (21.5, 350, None)


def test_large_csv_preserves_record_order_across_splits(spark, tmp_path):
    rng = random.Random(3)
    field_values = [
        "plain",
        " pad ",
        "a,b",
        '"',
        'say ""hi""',
        "x\ny",
        "\n\n",
        "x\r\ny\r",
        "ação\\",
        "#",
        "line\n" * 900,
    ]
    records = [
        [str(record_no), rng.choice(field_values), rng.choice(field_values)]
        for record_no in range(1, 151)
    ]
    (tmp_path / "a b.csv").write_bytes(
        b"\xef\xbb\xbf\r\n" + to_csv_bytes([["n", "x", "y"], *records[:90], [], []])
    )
    (tmp_path / "a#.csv").write_bytes(to_csv_bytes([["only", "a", "header"]]))
    (tmp_path / "a$.csv").write_bytes(
        to_csv_bytes([["N", "X", "Y"], [], *records[90:]], lineterminator="\n")[:-1]
    )

    with session_settings(spark, SMALL_SPLITS_CONF):
        actual = (
            large_csv.read_records(spark, str(tmp_path), col("headers")[0])
            .orderBy("record_no")
            .collect()
        )

    assert actual == [
        (record_no, "n" if record_no <= 90 else "N", cells)
        for record_no, cells in enumerate(records, start=1)
    ]


def test_loads_all_consolidated_ledger_parts_without_shuffling_text(
    spark, tmp_path, capsys
):
    for amount, name in enumerate(
        [".a.csv", "_b.csv", "c.csv", "d/e.csv", "_temporary/0/part-0.csv"], start=1
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(f"VALOR\n{amount}\n")
    non_data_files = {
        "_SUCCESS": b"{}\n{}",
        ".c.csv.crc": b"crc\x00\xff",
        "blank.csv": b"\n",
        "empty.csv": b"",
    }
    for name, content in non_data_files.items():
        (tmp_path / name).write_bytes(content)

    records_df = large_csv.read_records(spark, str(tmp_path), col("headers")[0])

    assert collect_sorted_rows(records_df) == [
        (record_no, "VALOR", [str(record_no)]) for record_no in (1, 2, 3, 4)
    ]
    records_df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not re.search(
        "content|records|col#|cells", " ".join(exchange_inputs)
    )


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (None, "absent"),
        (b"", "absent"),
        (b'a\n"b\nc\n', "inside quotes"),
        (
            MANY_RECORDS + b"A,x,1,234.50\n",
            "record 301 of .*ledger.csv is longer than the header",
        ),
        (
            MANY_RECORDS + 'A,"Baú\n",1\r\n'.encode("latin-1"),
            "record 301 of .*ledger.csv is not valid utf-8",
        ),
        (
            MANY_RECORDS + b'A,"x,1\n' + MANY_RECORDS + b'B,"y,2\n',
            "record 301 of .*ledger.csv leaves a quote open",
        ),
        (b"PLACA\rA\rB", "header that has an unquoted carriage return"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_missing_or_malformed_consolidated_ledger_raises_input_error(
    spark, tmp_path, content, message
):
    if content is not None:
        (tmp_path / "ledger.csv").write_bytes(content)
    with session_settings(spark, SMALL_SPLITS_CONF), pytest.raises(
        InputError, match=message
    ):
        file_load.load_consolidated_csv(
            spark, str(tmp_path / "ledger.csv"), str(tmp_path / "out")
        )


def test_corrupted_workbooks_do_not_fail_the_task(sample_dir):
    rng, corrupted_files = random.Random(4), []
    contents = [file["file_bytes"] for file in read_rows(sample_dir, "source_files")]
    workbooks = [content for content in contents if content.startswith(b"PK")]
    for i in range(3000):
        content = bytearray(rng.choice(workbooks))
        for _ in range(rng.randint(1, 4)):
            content[rng.randrange(len(content))] = rng.randrange(256)
        corrupted_files.append({"file_path": str(i), "content": bytes(content)})
    batch = pa.RecordBatch.from_pylist(
        [file | {"role": "", "only_sheet": None} for file in corrupted_files]
    )

    records = pa.Table.from_batches(decoding.decode_workbooks(1000, [batch]))

    assert len(records["file_path"].unique()) == len(corrupted_files)
