"""Stored input tables, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.schemas import TABLE_SCHEMAS
from lakeshore.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``.

    The declared schema is applied as a projection so the plan keeps Parquet
    column pruning and filter pushdown.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                      folder: str | None = None) -> DataFrame:
    """Read table ``name`` as a file stream: Parquet files that appear later are new input.

    By default the stream reads ``<name>.parquet`` under ``root``, which may be one
    file or a folder of them; pass ``folder`` to watch a folder whose every Parquet
    file belongs to the table.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file stream takes a plain path for a folder; a pattern, here one with a single choice, may also match a file.
    return reader.parquet(folder or table_path(root, f"{{{name}}}"))
