"""Raw feed readers.

Feeds are read with declared schemas: no inference pass over the data, and a
file whose columns drift from the declaration fails at read time instead of
changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.schemas import FEED_SCHEMAS, FEED_TAGS
from txnrisk.sources.csv_records import csv_records


#: CSV as feeds deliver it: quotes are doubled inside quoted text, which may hold line breaks.
#: An empty field is NULL and a quoted empty one is empty text; the marker only tells the two apart.
#: A header that differs from the declared columns, or a value that does not parse, fails the read.
CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "lineSep": "\n", "escape": '"', "nullValue": "\x01",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def feed_path(folder: str, feed: str) -> str:
    """All files and folders of one feed, ``<feed>*.parquet``, inside a folder of Parquet feeds."""
    return f"{folder.rstrip('/')}/{feed}*.parquet"


def read_feed(spark: SparkSession, path: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw feed with its declared schema. ``fmt`` is parquet or csv."""
    schema = FEED_SCHEMAS[feed]
    if fmt == "csv":
        return read_csv_feed(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three raw feeds of a folder, keyed by feed name."""
    return {name: read_feed(spark, feed_path(folder, name), name) for name in FEED_SCHEMAS}


def read_csv_feed(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV with a header. With a schema, no inference pass runs, and many tasks share a large file.

    ``path`` may be a glob, in which case all matching files form one feed.
    """
    if schema is None:
        return spark.read.options(**CSV_OPTIONS).option("inferSchema", True).csv(path)
    declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "header"} | {"mode": "FAILFAST"}
    return csv_records(spark, path, schema.names).select(F.inline(F.array(F.from_csv("record", declared, options))))


def read_csv_glob(spark: SparkSession, pattern: str, schema: StructType | None = None) -> DataFrame:
    """All files matching ``pattern`` as one feed."""
    return read_csv_feed(spark, pattern, schema)


def tag_source(df: DataFrame, tag: str) -> DataFrame:
    """Add the constant lineage column ``source_tag``."""
    return df.withColumn("source_tag", F.lit(tag))


def tagged_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return tag_source(read_feed(spark, feed_path(folder, feed), feed), FEED_TAGS[feed])
