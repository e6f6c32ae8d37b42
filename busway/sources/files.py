"""Typed CSV tables and folders of CSV results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from busway.sources.store import path_exists


def read_csv_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A header CSV file or folder read with the declared columns; an empty typed table when absent.

    Optional inputs (an intercity feed's counts, a hand-kept list) may be missing;
    the jobs then see no rows rather than a missing column.
    """
    schema = StructType.fromDDL(ddl)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.option("header", "true").schema(schema).csv(path)


def scan_csv_glob(spark: SparkSession, folder: str, pattern: str, ddl: str) -> DataFrame:
    """Every header CSV file under ``folder`` (any depth) whose name matches ``pattern``, stacked."""
    return (spark.read.option("header", "true").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", pattern).schema(StructType.fromDDL(ddl)).csv(folder))
