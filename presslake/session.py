"""Session helpers: the shared working folder and the time zone the jobs assume."""

from __future__ import annotations

import re
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    A session without that setting may still have a checkpoint folder of its own. With neither, a
    local session gets a new temporary folder; a cluster must name one, because its executors do
    not share local disks.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="presslake-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/presslake/{job}/{uuid.uuid4().hex}"


def use_utc(spark: SparkSession) -> None:
    """Timestamps in the article data are UTC wall-clock times; read and format them as such."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one stored Parquet table ``name`` from ``tables_dir``."""
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def materialize(df, job: str):
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Used at layer boundaries where one layer feeds several branches of a job: the branches then
    scan the stored layer (with column pruning) instead of recomputing it, and the lineage is cut,
    so a lost executor re-reads files rather than replaying the whole cleaning.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # known, so no job reads it from the files


def observed(observation: Observation, name: str) -> int:
    """A count that a finished write took on its way; 0 where Spark saw that there was nothing to write."""
    try:
        return int(observation.get[name])
    except Py4JJavaError:  # an empty input leaves a plan without the observation, and so an empty row
        return 0
