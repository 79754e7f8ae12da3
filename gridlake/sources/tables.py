"""Read the pipeline's input tables with their declared schemas.

A folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of files). Reading with a declared schema skips
inference, fails fast on drift, and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.schemas import INPUT_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from folder ``root``."""
    schema = INPUT_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
