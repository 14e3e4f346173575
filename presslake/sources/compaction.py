"""Merging the small hourly landing files into few files a day, without changing a row.

Landed files are never touched. A merged day is a new dataset, and it counts from the moment its
commit is appended to the list of commits, which is a single small file. Readers take each day from its latest
commit, plus whatever landed after it. A run that stops before the commit leaves a dataset that
nobody reads; a later run merges the day again. Landed files that a commit names may be
expired by the storage's own retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presslake.schemas import BRONZE_ROW
from presslake.session import read_stored

DAY = ["year", "month", "day"]
HOURLY_FILE = r"(year=(\d+)/month=(\d+)/day=(\d+)/hour=\d+/[^/]+)$"
# Bytes of one merged file.
FILE_BYTES = 256 << 20
COMMIT = "version long, year string, month string, day string, path string, rows long, files_before long, files_after long, file string"


def _file_key(path: Column) -> dict[str, Column]:
    """The day of an hourly file, and its path below the landing folder."""
    parts = {name: F.regexp_extract(path, HOURLY_FILE, i) for i, name in enumerate(DAY, start=2)}
    return {"file": F.regexp_extract(path, HOURLY_FILE, 1), **parts}


class Landing:
    """Hourly landing folders under ``hourly`` and merged days under ``merged``."""

    def __init__(self, spark: SparkSession, hourly: str, merged: str):
        self.spark, self.hourly, self.merged = spark, hourly.rstrip("/"), merged.rstrip("/")

    def commits(self) -> DataFrame:
        """One row per merged hourly file of each day's latest commit."""
        stored = read_stored(self.spark, f"{self.merged}/commits")
        if stored is None:
            return self.spark.createDataFrame([], COMMIT)
        latest = F.max("version").over(Window.partitionBy(*DAY))
        return stored.withColumn("_latest", latest).where("version = _latest").drop("_latest")

    def _waiting(self) -> DataFrame:
        """Hourly files that no commit names, with their days and sizes; only the listing is read."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json*")  # also compressed
        files = files.load(self.hourly).select("path", "length").withColumns(_file_key(F.col("path")))
        return files.where("file != ''").join(self.commits().select("file"), "file", "left_anti")

    def _hourly_lines(self, days: list[tuple]) -> DataFrame:
        """The unmerged JSON lines of some days, as text, so that nothing is parsed or written anew."""
        lines = self.spark.read.option("lineSep", "\n").schema("value string, year string, month string, day string")
        lines = lines.text(self.hourly).where(_one_of(days)).withColumn("file", _file_key(F.col("_metadata.file_path"))["file"])
        return lines.join(self.commits().select("file"), "file", "left_anti").select("value", *DAY)

    def _merged_lines(self, days: list[tuple] | None = None) -> DataFrame | None:
        """The JSON lines of merged days in their latest version."""
        current = self.commits().select("path", *DAY).distinct()
        current = current if days is None else current.where(_one_of(days))
        paths = [r["path"] for r in current.collect()]  # one row a day
        if not paths:
            return None
        reader = self.spark.read.option("lineSep", "\n").option("basePath", f"{self.merged}/days")
        lines = reader.schema("value string, run string, year string, month string, day string").text(paths)
        return lines.select("value", *DAY)

    def lines(self) -> DataFrame:
        """Every landed JSON line once, with its day."""
        days = [tuple(r) for r in self._waiting().select(*DAY).distinct().collect()]  # one row a day
        parts = [p for p in (self._hourly_lines(days) if days else None, self._merged_lines()) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], "value string, year string, month string, day string")
        return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]

    def rows(self, schema: T.StructType = BRONZE_ROW) -> DataFrame:
        """Every landed row once, whether its day is merged or not."""
        return self.lines().select(F.from_json("value", schema).alias("row"), *DAY).select("row.*", *DAY)

    def compact(self, file_bytes: int = FILE_BYTES) -> list[tuple]:
        """Merge all days with waiting files; returns them as (year, month, day).

        A day gets as many files as its size asks for, never more than it has now. It is committed only if
        the merged dataset, read back, holds as many lines as before with the same checksum.
        """
        waiting = self._waiting().persist()
        days = [tuple(r) for r in waiting.select(*DAY).distinct().collect()]  # one row a day
        if not days:
            waiting.unpersist()
            return []
        earlier = self.commits().where(_one_of(days))
        version = (self.commits().agg(F.max("version")).first()[0] or 0) + 1
        hourly, merged = self._hourly_lines(days), self._merged_lines(days)
        lines = hourly if merged is None else hourly.unionByName(merged)

        now = earlier.groupBy(*DAY).agg(F.first("files_after").alias("n"))
        sizes = waiting.groupBy(*DAY).agg(F.count("*").alias("hourly_files"), F.sum("length").alias("bytes"))
        sizes = sizes.join(now, DAY, "left").select(
            *DAY,
            F.least(
                F.col("hourly_files") + F.coalesce("n", F.lit(0)),
                F.ceil(F.col("bytes") / file_bytes) + F.coalesce("n", F.lit(0)),
            ).alias("files"),
        )
        # Lines with the same day and number end up in the same file.
        dealt = lines.join(F.broadcast(sizes), DAY).withColumn("part", F.pmod(F.xxhash64("value"), F.col("files")))
        target = f"{self.merged}/days/run={uuid.uuid4().hex}"  # a stopped run's folder is never reused
        dealt.repartition(*DAY, "part").select("value", *DAY).write.partitionBy(*DAY).text(target)

        self._commit(lines, waiting, earlier, version, target)
        waiting.unpersist()
        return days

    def _commit(self, lines: DataFrame, waiting: DataFrame, earlier: DataFrame, version: int, target: str) -> None:
        """Compare the merged days with what they replace, then make them count."""
        total = [F.count("*").alias("rows"), F.sum(F.xxhash64("value").cast("decimal(38,0)")).alias("checksum")]
        before = lines.groupBy(*DAY).agg(*total)
        written = self.spark.read.option("lineSep", "\n").schema("value string, year string, month string, day string").text(target)
        files = F.count_distinct(F.col("_metadata.file_path")).alias("files_after")
        after = written.groupBy(*DAY).agg(*total, files)
        same = after.join(before, [*DAY, "rows", "checksum"]).drop("checksum").persist()
        expected, found = before.count(), same.count()
        if found != expected:
            raise RuntimeError(f"{expected - found} of {expected} merged days differ from their hourly files")
        names = waiting.select(*DAY, "file").unionByName(earlier.select(*DAY, "file"))
        names = names.withColumn("files_before", F.count("*").over(Window.partitionBy(*DAY)))
        path = F.concat(F.lit(target), *[F.concat(F.lit(f"/{c}="), F.col(c)) for c in DAY])
        commit = names.join(same, DAY).withColumns({"version": F.lit(version).cast("long"), "path": path})
        columns = [field.name for field in T.StructType.fromDDL(COMMIT)]
        # A single file, so that all days of the run count at once or not at all.
        commit.select(*columns).coalesce(1).write.mode("append").parquet(f"{self.merged}/commits")
        same.unpersist()


def _one_of(days: list[tuple]) -> Column:
    """Whether a row belongs to one of some days; the reader skips the folders of all others."""
    by_month: dict[tuple, list[str]] = {}
    for year, month, day in days:
        by_month.setdefault((year, month), []).append(day)
    found = F.lit(False)
    for (year, month), numbers in by_month.items():
        found |= (F.col("year") == year) & (F.col("month") == month) & F.col("day").isin(numbers)
    return found
