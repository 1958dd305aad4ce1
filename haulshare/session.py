"""Spark session setup, configuration helpers, and the shared folder for intermediate results."""

import atexit
import re
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from haulshare import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROWS_PER_TASK_KEY = "spark.haulshare.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
BUCKET_BYTES_KEY = "spark.haulshare.bucketBytes"
DEFAULT_BUCKET_BYTES = "256m"
# Charge rows are more than ten times larger in task memory than in Parquet.
TASK_BYTES_KEY = "spark.haulshare.taskBytes"
DEFAULT_TASK_BYTES = "16m"


def build_session(app_name: str = "haulshare") -> SparkSession:
    """Get or create the CLI's Spark session. Master, memory and partition counts come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task processes; larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, key: str, *default: str) -> int:
    """Read a size setting such as ``128m`` and convert it to bytes."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key, *default).strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate the bucket count for data derived from ``df`` using its input file sizes, without running a job."""
    size_bytes = sum(relation.sizeInBytes() for relation in _get_scanned_relations(df))
    return (
        size_bytes
        // get_conf_bytes(df.sparkSession, BUCKET_BYTES_KEY, DEFAULT_BUCKET_BYTES)
        + 1
    )


def estimate_task_count(*dfs: DataFrame) -> int | None:
    """Estimate the number of tasks needed to sort or group ``dfs`` using their input file sizes.

    Return None if the data fits in one task, since any count Spark chooses is then sufficient. Does not run a job.
    """
    spark = dfs[0].sparkSession
    size_bytes = sum(
        relation.sizeInBytes()
        for relation in {
            relation for df in dfs for relation in _get_scanned_relations(df)
        }
    )
    num_tasks = (
        size_bytes // get_conf_bytes(spark, TASK_BYTES_KEY, DEFAULT_TASK_BYTES) + 1
    )
    num_cores = spark.sparkContext.defaultParallelism
    return -(-num_tasks // num_cores) * num_cores if num_tasks > 1 else None


def _get_scanned_relations(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        leaf.relation()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, which is negative if broadcasting is disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out. It gets a temporary folder, removed at exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            filesystem.qualify_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="haulshare-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and truncate its lineage. The result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as Parquet to allow column pruning and accurate size statistics.

    Loops must call this once per iteration: a checkpoint retains its plan's size estimate, which every join multiplies.
    """
    folder = new_work_folder(df.sparkSession, "stage")
    writer = (
        df.write
        if rows_per_file is None
        else df.write.option("maxRecordsPerFile", rows_per_file)
    )
    writer.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.literal(folder))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
