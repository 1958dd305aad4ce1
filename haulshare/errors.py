"""User-facing errors with actionable messages."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException


class InputError(ValueError):
    """Raised when an input is missing, unreadable or invalid."""


@contextmanager
def explaining_absence(what: str, path: str) -> Iterator[None]:
    """Re-raise Spark's ``PATH_NOT_FOUND`` error as an ``InputError`` that names the missing input."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise InputError(f"{what} is absent: nothing lies at {path}.") from error


@contextmanager
def explaining_bad_rows() -> Iterator[None]:
    """Re-raise a row validation failure from ``raise_error`` as an ``InputError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        error_match = re.search(
            r"(?s)\[USER_RAISED_EXCEPTION\] (.*?) SQLSTATE", str(error)
        )
        if error_match is None:
            raise
        raise InputError(error_match[1]) from error
