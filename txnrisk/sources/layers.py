"""Layer tables addressed by path.

Layers default to Parquet. A Parquet overwrite is neither atomic nor
versioned: a failed write leaves a partial folder, and readers during the
write may see missing files. Pass ``fmt="delta"`` where Delta Lake is
installed to get atomic, versioned replacement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """A frame does not carry the declared columns and types of its layer."""


def schema_signature(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, declared: StructType) -> DataFrame:
    """Raise unless ``df`` has exactly the declared column names and types."""
    got, want = schema_signature(df.schema), schema_signature(declared)
    if got != want:
        raise SchemaMismatch(f"columns {got} differ from declared {want}")
    return df


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: StructType | None = None) -> DataFrame:
    """Read the current contents of a layer. Raises if it cannot be read."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_partitioned(df: DataFrame, path: str, by: str | Sequence[str] = "source_tag",
                      fmt: str = "parquet") -> None:
    """Overwrite a table partitioned by ``by`` (bronze lands one folder per tag)."""
    cols = [by] if isinstance(by, str) else list(by)
    df.write.mode("overwrite").partitionBy(*cols).format(fmt).save(path)


def overwrite_layer(df: DataFrame, path: str, declared: StructType | None = None,
                    fmt: str = "parquet") -> None:
    """Replace the rows of a layer, keeping its declared schema.

    Parquet stores no table schema to enforce, so the frame is compared with
    the declaration before anything is written.
    """
    if declared is not None:
        check_schema(df, declared)
    df.write.mode("overwrite").format(fmt).save(path)


def replace_layer(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace both rows and schema of a layer."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    writer.save(path)


def append_layer(df: DataFrame, path: str, by: str | Sequence[str] | None = None,
                 fmt: str = "parquet") -> None:
    writer = df.write.mode("append").format(fmt)
    if by:
        writer = writer.partitionBy(*([by] if isinstance(by, str) else list(by)))
    writer.save(path)
