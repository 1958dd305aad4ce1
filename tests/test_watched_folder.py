"""Test streaming ingestion from a real folder as files arrive. The corrupt files are synthetic test data."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from haulshare.errors import InputError
from haulshare.operators import registry
from haulshare.sources.drop_folder import DecodedFiles, read_files
from haulshare.streaming.drop_folder import WatchedFolderSync
from haulshare.streaming.folder_source import FolderListingSource, watch_files
from tests.support import assert_same_rows, collect_sorted_rows, make_workbook

LEDGER = "Rateios_Consolidado"
BASE = "Base_Veiculos_Unificada"
ACTIVE = "RELATÓRIO DE VEÍCULOS ATIVOS"


def write_files(folder, files):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)


@pytest.mark.parametrize("tasks", [1, 3, 50])
def test_partitions_list_each_file_once_and_offset_tracks_only_file_changes(
    tmp_path, tasks
):
    paths = ["_a", ".b", "c/_d/.e/f g%", *(f"h/{n % 4}/{n % 3}/{n}" for n in range(30))]
    write_files(tmp_path, dict.fromkeys(paths, b""))
    reader = FolderListingSource(
        {"root": f"file:{tmp_path}/", "tasks": tasks}
    ).streamReader(None)

    partitions = reader.partitions({}, {})
    offset = reader.latestOffset()
    listed_paths = [
        path
        for partition in partitions
        for batch in reader.read(partition)
        for path in batch["location"].to_pylist()
    ]
    assert sorted(listed_paths) == sorted(f"file:{tmp_path}/{path}" for path in paths)
    assert min(tasks, 3) <= len(partitions) <= tasks

    (tmp_path / "empty folder").mkdir()
    assert reader.initialOffset() != offset == reader.latestOffset()
    os.utime(tmp_path / ".b", (0, 0))
    assert reader.latestOffset() != offset


def test_streaming_ingest_across_restart_matches_batch_load(spark, tmp_path):
    class FailingJob(WatchedFolderSync):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise OSError("stopped")

    source_dir = tmp_path / "drop [1]"
    job_dir = str(tmp_path / "job")
    initial_files = {
        f"b/{LEDGER}.csv": b"MONTH_LABEL,PLACA,VALOR,Marca\nm1,A,10,later by name\nm1,B,20,\n",
        f"{BASE}.xlsx": make_workbook({"a": [["Placa", "FIPE"], ["A", 500]]}),
        f"{BASE}_empty.xlsx": b"",
    }
    write_files(source_dir, initial_files)
    with pytest.raises(StreamingQueryException, match="stopped"):
        FailingJob(spark, job_dir, 2025).catch_up(watch_files(spark, str(source_dir)))

    write_files(
        source_dir,
        {
            f"_{BASE}.xlsx": make_workbook(
                {"a": [["Placa", "FIPE"], ["A", 900], ["C", 1]], "broken": "<row>"}
            )
        },
    )
    write_files(
        source_dir,
        {f"a/.{LEDGER}.csv": b"MONTH_LABEL,PLACA,VALOR,Marca\nm1,A,1,first by name\n"}
        | initial_files,
    )
    job = WatchedFolderSync(spark, job_dir, 2025)
    query = job.start(watch_files(spark, str(source_dir)))
    try:
        query.processAllAvailable()
        write_files(
            tmp_path,
            {
                f"new/_sub/{ACTIVE}.xlsx": make_workbook(
                    {"a": [["Placa", "Ano Modelo"], ["B", 2020]]}
                )
            },
        )
        (tmp_path / "new").rename(source_dir / "new")
        # Call twice: the first call may return based on a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    result_df = job.read().select(
        "license_plate",
        "current_payment",
        "equipment_brand",
        "fleet_age",
        "registry_value",
    )
    assert collect_sorted_rows(result_df) == [
        ("A", 11, "first by name", None, 900),
        ("B", 20, "Desconhecido", 5, None),
    ]
    batch_load = DecodedFiles(read_files(spark, str(source_dir)))
    assert_same_rows(job.tables.master.read(), registry.master(batch_load.vehicles()))
    assert_same_rows(job.tables.read(), batch_load.asset_months(2025))
    assert_same_rows(job.tables.quarantine.read(), batch_load.problems())
    assert set(job.tables.touched.read().collect()) == {
        (f"new/_sub/{ACTIVE}.xlsx", None),
        (None, "B"),
    }


def test_missing_folder_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="folder to watch is absent"):
        watch_files(spark, str(tmp_path / "absent"))
