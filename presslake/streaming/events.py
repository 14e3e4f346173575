"""Article events on the topic: the envelope, publishing, reading and decoding.

A broker is used when its servers are given; otherwise a folder of (key, value, topic) Parquet
records stands in for the topic, with the same columns a Kafka source yields.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presslake.functions.text import non_empty
from presslake.operators.silver import as_of_col
from presslake.schemas import EVENT_VALUE, RAW_FIELDS, TOPIC_RECORD
from presslake.session import observed

TOPIC = "news-articles-raw"
MODE = "streaming"
CORRUPT = "_corrupt_record"


def envelope(raw: DataFrame, as_of, keep: list[str] | None = None) -> DataFrame:
    """One keyed event per article: key = article_id ('unknown' if missing), value = JSON.

    The value holds the eleven raw fields (nulls written as null), the ingestion time as ISO text
    and the ingestion mode.
    """
    keep = keep or []
    stamp = F.date_format(as_of_col(as_of), "yyyy-MM-dd'T'HH:mm:ss")
    value = F.to_json(
        F.struct(*[F.col(c) for c in RAW_FIELDS], stamp.alias("ingested_at"), F.lit(MODE).alias("ingestion_mode")),
        {"ignoreNullFields": "false"},
    )
    key = F.when(non_empty("article_id"), F.col("article_id")).otherwise(F.lit("unknown"))
    return raw.select(*keep, key.alias("key"), value.alias("value"))


def publish(events: DataFrame, topic: str = TOPIC, path: str | None = None, servers: str | None = None) -> int:
    """Send (key, value) events to ``topic`` and return how many were sent.

    With ``servers`` the events go to the broker (all replicas acknowledge, three retries);
    otherwise they are appended to the file-backed topic at ``path``. The count is measured by
    the write itself through an observation, so the batch is read once.
    """
    obs = Observation("published")
    counted = events.select("key", "value").observe(obs, F.count(F.lit(1)).alias("sent"))
    if servers:
        (
            counted.write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("kafka.acks", "all")
            .option("kafka.retries", "3")
            .option("topic", topic)
            .save()
        )
    else:
        if path is None:
            raise ValueError("a topic folder is needed when no broker is given")
        counted.withColumn("topic", F.lit(topic)).write.mode("append").parquet(path)
    return observed(obs, "sent")


def read_topic(spark: SparkSession, path: str | None = None, servers: str | None = None, topic: str = TOPIC,
               stream: bool = True, max_per_trigger: int | None = None) -> DataFrame:
    """Topic records (key, value, topic, partition, offset, timestamp) from the earliest offset.

    ``path`` is a folder or glob of stored records; ``servers`` reads the broker instead.
    """
    reader = spark.readStream if stream else spark.read
    if servers:
        r = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
        r = r.option("startingOffsets", "earliest")
        if stream and max_per_trigger:
            r = r.option("maxOffsetsPerTrigger", max_per_trigger)
        df = r.load()
        return df.select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "topic",
            "partition",
            "offset",
            "timestamp",
        )
    r = reader.schema(TOPIC_RECORD)
    if stream and max_per_trigger:
        r = r.option("maxFilesPerTrigger", max_per_trigger)
    return r.parquet(path)


def arrivals(records: DataFrame, topic: str, parts: int) -> Iterator[int]:
    """Append a stored record log to the file-backed topic at ``topic``, part by part as it arrived.

    Yields after each part, so that a stream can take it up before the next one arrives. A part is a
    range of broker times with about the same number of records as the others; each is one filtered read.
    """
    micros = F.unix_micros("timestamp")
    shares = [i / parts for i in range(1, parts)]
    cuts = records.select(F.percentile_approx(micros, F.lit(shares).cast("array<double>"), 1000)).first()[0] if shares else []
    bounds = [None, *sorted(set(cuts or [])), None]
    for number, (low, high) in enumerate(zip(bounds, bounds[1:])):
        part = records if low is None else records.where(F.col("timestamp") > F.timestamp_micros(F.lit(low)))
        part = part if high is None else part.where(F.col("timestamp") <= F.timestamp_micros(F.lit(high)))
        part.select(*TOPIC_RECORD.names).write.mode("append").parquet(topic)
        yield number


def decode(records: DataFrame) -> DataFrame:
    """Decode each value by the event schema: ``ok`` when it is one JSON object, fields when ok.

    Pretty-printed values decode; unknown fields are ignored; truncated or non-JSON values, and values
    with anything but white space after the object, give ok = false and null fields.
    """
    # The JSON reader stops after the first value. Inside an outer object and an outer array, text
    # after it is an error in one of them at least.
    schema = T.StructType([T.StructField("event", EVENT_VALUE), T.StructField(CORRUPT, T.StringType())])
    outer = F.concat(F.lit('{"event":'), F.col("value"), F.lit("}"))
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}
    df = records.withColumn("_v", F.from_json(outer, schema, options))
    single = F.json_array_length(F.concat(F.lit("["), F.col("value"), F.lit("]"))) == 1
    ok = F.col("_v.event").isNotNull() & F.col(f"_v.{CORRUPT}").isNull() & single
    df = df.withColumn("ok", F.coalesce(ok, F.lit(False)))
    fields = [f.name for f in EVENT_VALUE.fields]
    return df.select(
        *[c for c in records.columns],
        "ok",
        *[F.when(F.col("ok"), F.col(f"_v.event.{f}")).alias(f) for f in fields],
    )


def quarantine_reason(decoded: DataFrame) -> Column:
    """Why a record is not usable: 'unparseable', 'no_url', 'no_content'; null for a usable one."""
    return (
        F.when(~F.col("ok"), F.lit("unparseable"))
        .when(~non_empty("url"), F.lit("no_url"))
        .when(F.col("content").isNull(), F.lit("no_content"))
    )


def ingested_time(c: str = "ingested_at") -> Column:
    """The ISO ingestion text of an event as a UTC timestamp."""
    return F.coalesce(
        F.try_to_timestamp(F.col(c), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")),
        F.try_to_timestamp(F.col(c), F.lit("yyyy-MM-dd'T'HH:mm:ss")),
        F.try_to_timestamp(F.col(c), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(F.col(c)),
    )


def as_raw(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded events in the raw-article shape, keeping the record coordinates."""
    keep = keep or ["partition", "offset", "timestamp"]
    return decoded.select(*keep, *RAW_FIELDS)
