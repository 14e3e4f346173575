"""The article lake: landing folders, bronze by source, JSON and Parquet sinks, scans and listings.

Every writer is a partitioned DataFrame write; nothing is gathered on the driver. Landing keys
(ingestion hour, store day, source key) are plain columns, so readers prune folders by them.
The two landing layouts get their own roots, because Spark refuses to read two partition layouts
under one root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presslake.operators.silver import as_of_col
from presslake.schemas import BRONZE_ROW

CORRUPT = "_corrupt_record"
# Article JSON is stored compressed; Spark and most other readers open such files as they are.
COMPRESSION = "gzip"
# An hourly run id carries its schedule time, e.g. scheduled__2026-03-01T02:00:00+00:00__00.
RUN_TIME = r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:[+-]\d{2}:\d{2}|Z)?)"


def batch_time(batch_id: Column, default) -> Column:
    """The UTC time named in an hourly batch id, else ``default``."""
    text = F.regexp_extract(batch_id, RUN_TIME, 1)
    parsed = F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
    )
    return F.coalesce(F.when(text != "", parsed), as_of_col(default) if not isinstance(default, Column) else default)


def hour_parts(ts: Column) -> dict[str, Column]:
    return {
        "year": F.date_format(ts, "yyyy"),
        "month": F.date_format(ts, "MM"),
        "day": F.date_format(ts, "dd"),
        "hour": F.date_format(ts, "HH"),
    }


def land_hourly(rows: DataFrame, root: str, ingested_at: Column) -> None:
    """Append rows unchanged as JSON under year=/month=/day=/hour= of their ingestion time.

    Rows are rebalanced by folder first: without it every task writes a file into every hour it
    holds (tasks × hours small files); with it adaptive execution packs each folder into few
    files and splits an hour holding a large share of the batch over several tasks.
    """
    parts = hour_parts(ingested_at)
    keyed = rows.withColumns(parts).hint("rebalance", *parts)
    keyed.write.mode("append").partitionBy(*parts).json(root, compression=COMPRESSION)


def source_key(source: Column) -> Column:
    """Folder key of a source: spaces become '_', a null or empty source is 'unknown'."""
    return F.when(source.isNull() | (source == ""), F.lit("unknown")).otherwise(F.regexp_replace(source, " ", "_"))


def store_bronze(rows: DataFrame, root: str, as_of) -> None:
    """Append raw rows unchanged under source_key=/year=/month=/day= of the store time.

    The folder key is a separate column, so each row keeps its own source value intact. The rows
    are rebalanced by folder before the write: adaptive execution packs small folders into few
    files and splits a folder holding a third of the rows over several tasks.
    """
    stamp = as_of_col(as_of)
    keyed = rows.withColumns(
        {
            "source_key": source_key(F.col("source")),
            "year": F.date_format(stamp, "yyyy"),
            "month": F.date_format(stamp, "MM"),
            "day": F.date_format(stamp, "dd"),
        }
    )
    keyed = keyed.hint("rebalance", "source_key", "year", "month", "day")
    keyed.write.mode("append").partitionBy("source_key", "year", "month", "day").json(root, compression=COMPRESSION)


def read_json_rows(spark: SparkSession, path: str, schema: T.StructType = BRONZE_ROW, multiline: bool = False) -> DataFrame:
    """Read article JSON with a fixed schema; unreadable records keep their text in ``_corrupt_record``.

    JSON Lines by default; ``multiline`` reads files that each hold one JSON array or object.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    return (
        spark.read.schema(with_corrupt)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("multiLine", multiline)
        .option("encoding", "UTF-8")
        .json(path)
    )


def folder_counts(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Rows per partition folder under ``root``; only the folder keys are read (no schema inference)."""
    schema = ", ".join(f"{k} string" for k in keys)
    return spark.read.schema(schema).json(root).groupBy(*keys).agg(F.count("*").alias("rows"))


def scan_bronze(spark: SparkSession, path: str, multiline: bool = False) -> tuple[DataFrame, DataFrame]:
    """(articles, unreadable) read back from bronze JSON; unreadable records are set aside, not raised.

    Unreadable rows keep their text in ``_corrupt_record`` next to ``seq``; Spark refuses a scan
    that reads the corrupt-record column alone, so use both columns when counting them.
    """
    df = read_json_rows(spark, path, multiline=multiline)
    bad = F.col(CORRUPT).isNotNull()
    return df.filter(~bad).drop(CORRUPT), df.filter(bad).select("seq", CORRUPT)


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as UTF-8 JSON Lines."""
    df.write.mode("overwrite").option("encoding", "UTF-8").option("ignoreNullFields", "false").json(path, compression=COMPRESSION)


SOURCE_TEXT = "source_text"


def write_enriched(df: DataFrame, path: str) -> None:
    """Overwrite enriched Parquet partitioned by publication year, month and source.

    Folder names cannot tell an empty source from a missing one, so the exact source text is
    also kept as a data column; :func:`read_enriched` restores it.
    """
    keyed = df.withColumn(SOURCE_TEXT, F.col("source")).hint("rebalance", "pub_year", "pub_month", "source")
    keyed.write.mode("overwrite").partitionBy("pub_year", "pub_month", "source").parquet(path)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Enriched rows read back from :func:`write_enriched`, each with its exact source value."""
    df = spark.read.parquet(path)
    if SOURCE_TEXT in df.columns:
        df = df.withColumn("source", F.col(SOURCE_TEXT)).drop(SOURCE_TEXT)
    return df


def read_articles(spark: SparkSession, path: str, view: str = "articles", schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet dataset (path ending .parquet) or JSON otherwise, and expose it as a view."""
    if path.rstrip("/").endswith(".parquet"):
        df = read_enriched(spark, path)
    else:
        reader = spark.read.option("mode", "PERMISSIVE")
        df = reader.schema(schema).json(path) if schema is not None else reader.json(path)
    df.createOrReplaceTempView(view)
    return df


def write_tables(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write each table as its own JSON dataset named after it; return name to path."""
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{root.rstrip('/')}/{name}"
        write_json(df, paths[name])
    return paths


def read_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: spark.read.json(f"{root.rstrip('/')}/{n}") for n in names}


def inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (recursively) with its size and modification time.

    The listing is a distributed scan of file metadata; file contents are never read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return files.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
