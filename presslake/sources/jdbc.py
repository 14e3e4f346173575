"""Delivery of warehouse tables to a relational database over JDBC, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append",
                batch_size: int = 10_000) -> None:
    """Write ``df`` to ``table`` in batched inserts, one connection per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode(mode).jdbc(url, table, properties=props)


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 8) -> DataFrame:
    """Read ``table``; with a numeric ``partition_column`` and bounds the read is split into ranges."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def deliver(tables: dict[str, DataFrame], url: str, properties: dict | None = None) -> None:
    """Write every warehouse table under its own name."""
    for name, df in tables.items():
        write_table(df, url, name, properties, mode="overwrite")
