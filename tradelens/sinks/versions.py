"""Tables that grow run by run: a run's rows are seen once they are complete, or not at all."""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_store_version(rows: DataFrame, store_root: str, replace: bool = True) -> int:
    """Publish ``rows`` as a new version of a store, or add them to it; returns the version.

    The rows go to a folder of their own.  Only then is the folder entered in the
    store's list of versions.  A run that stops half-way leaves a folder that no
    list names: readers keep the old store, and the run can be repeated.
    """
    spark = rows.sparkSession
    version, folder = time.time_ns(), uuid.uuid4().hex
    rows.write.parquet(f"{store_root}/data/{folder}")
    entry = spark.createDataFrame([(version, folder, replace)], "version long, folder string, replaces boolean")
    entry.coalesce(1).write.mode("append").parquet(f"{store_root}/versions")
    return version


def read_store(spark: SparkSession, store_root: str) -> DataFrame:
    """The rows of the latest published version and of what was added to it since."""
    entries = spark.read.parquet(f"{store_root}/versions").orderBy(F.desc("version")).collect()
    parts = []
    for entry in entries:
        parts.append(f"{store_root}/data/{entry.folder}")
        if entry.replaces:
            break
    return spark.read.parquet(*parts)


def read_store_if_any(spark: SparkSession, store_root: str, schema: str) -> DataFrame:
    """As :func:`read_store`; no rows of ``schema`` before the first run."""
    try:
        return read_store(spark, store_root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
