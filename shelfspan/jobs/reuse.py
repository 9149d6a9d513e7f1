"""Check whether a job's latest build can be reused instead of rebuilt."""

import logging
from collections.abc import Callable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from shelfspan.errors import MissingOutputError
from shelfspan.sources.builds import Build

log = logging.getLogger(__name__)

# Spark error classes that indicate a missing or unreadable file.
_READ_ERROR_CLASSES = ("FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER", "PATH_NOT_FOUND")


def load_if_reusable[T](
    spark: SparkSession,
    location: str,
    build_config: dict[str, Any],
    loader: Callable[[Build], T],
) -> T | None:
    """Load the latest build at `location` with `loader`, or return None if it must be rebuilt.

    A rebuild is needed if no build exists, if it was published with a different `build_config`, or
    if `loader` finds an incomplete or unreadable table. Validation errors on a readable table
    propagate, as does any other failure, such as a cancelled Spark job.
    """
    try:
        build = Build.latest(spark, location)
        if build.notes.get("recipe") == build_config:
            return loader(build)
        log.info(
            "Rebuilding %s: it was made from another source or with other options",
            location,
        )
    except (MissingOutputError, Py4JJavaError, PySparkException) as error:
        is_read_error = any(
            error_class in str(error) for error_class in _READ_ERROR_CLASSES
        )
        if not (is_read_error or isinstance(error, MissingOutputError)):
            raise
        log.info("Rebuilding %s: %s", location, error)
    return None
