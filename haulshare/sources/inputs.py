"""Readers for the input tables, each stored in the data folder as ``NAME.parquet``."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from haulshare import filesystem
from haulshare.errors import InputError, explaining_absence
from haulshare.operators.frames import local_table
from haulshare.schemas import SCHEMAS


def _table_path(folder: str, name: str) -> str:
    return filesystem.literal(f"{folder}/{name}.parquet")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    with explaining_absence(f"The table {name}", f"{folder}/{name}.parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(_table_path(folder, name))


def read_optional_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist."""
    if filesystem.exists(spark, f"{folder}/{name}.parquet"):
        return read_input(spark, folder, name)
    return local_table(spark, [], SCHEMAS[name])


def check_input(spark: SparkSession, folder: str, name: str) -> None:
    """Raise a descriptive error if the table is missing, is not valid Parquet, or has none of the expected columns."""
    expected_columns = read_input(spark, folder, name).columns
    try:
        actual_columns = spark.read.parquet(_table_path(folder, name)).columns
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(
            f"The table {name} in {folder} is unreadable: it is not valid Parquet."
        ) from error
    if not set(actual_columns) & set(expected_columns):
        raise InputError(
            f"The table {name} in {folder} is unreadable: it has none of the columns {expected_columns}."
        )


def list_input_files(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """List the path, length and modification time of every file in the given tables, without reading contents."""
    paths = [_table_path(folder, name) for name in names]
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )
