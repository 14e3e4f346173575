"""Topic jobs: publishing article events and consuming the stored topic records as a stream.

The stored ``article_stream`` table is the topic's record log; streams read it from the earliest
offset with a checkpoint under a fresh folder of the shared working area.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from presslake.operators import gold as gd
from presslake.operators import matching as mt
from presslake.operators import warehouse as wh
from presslake.queries.articles import DEFAULT_AS_OF, raw
from presslake.session import read_table, run_dir
from presslake.sources import lake
from presslake.streaming import events as ev
from presslake.streaming import jobs as sj
from presslake.streaming import warehouse as sw

# The stored log reaches the incremental jobs in so many parts, one run of the stream each.
PARTS = 4


def topic_records(spark, tables_dir, stream=True):
    """The stored topic log, as a stream (from the earliest record) or as a table."""
    if not stream:
        return read_table(spark, tables_dir, "article_stream")
    return ev.read_topic(spark, path=f"{tables_dir.rstrip('/')}/article_stream.parque[t]")


def event_envelope(spark, tables_dir):
    return ev.envelope(raw(spark, tables_dir), DEFAULT_AS_OF, keep=["seq"])


def stream_publish(spark, tables_dir):
    topic = run_dir(spark, "topic")
    sent = ev.publish(ev.envelope(raw(spark, tables_dir), DEFAULT_AS_OF), path=topic)
    return spark.createDataFrame([(sent,)], "sent long")


def ingest_dual(spark, tables_dir, mode: str = "both"):
    """Send one batch to the lake, the topic or both; the batch is read once for both targets."""
    if mode not in ("batch", "streaming", "both"):
        raise ValueError(f"unknown mode {mode!r}")
    batch = raw(spark, tables_dir).persist()
    rows = []
    if mode in ("batch", "both"):
        root = run_dir(spark, "landing")
        lake.land_hourly(batch, root, lake.batch_time(F.col("batch_id"), DEFAULT_AS_OF))
        rows.append(("lake", lake.folder_counts(spark, root, ["year"]).agg(F.sum("rows")).first()[0]))
    if mode in ("streaming", "both"):
        sent = ev.publish(ev.envelope(batch, DEFAULT_AS_OF), path=run_dir(spark, "topic"))
        rows.append(("stream", sent))
    batch.unpersist()
    return spark.createDataFrame(rows, "target string, rows long")


def stream_consume(spark, tables_dir):
    base = run_dir(spark, "consume")
    sj.consume(topic_records(spark, tables_dir), f"{base}/decoded", f"{base}/checkpoint")
    out = spark.read.parquet(f"{base}/decoded")
    return out.select(
        "partition", "offset", "key", "ok", "article_id", "title", "source", "url", "ingested_at", "ingestion_mode"
    )


def stream_quarantine(spark, tables_dir):
    d = ev.decode(topic_records(spark, tables_dir, stream=False))
    return d.select("partition", "offset", ev.quarantine_reason(d).alias("reason")).filter(F.col("reason").isNotNull())


def _silver_stream(spark, tables_dir):
    base = run_dir(spark, "stream_silver")
    sj.stream_silver(topic_records(spark, tables_dir), f"{base}/silver", f"{base}/checkpoint", DEFAULT_AS_OF)
    return sj.read_silver(spark, f"{base}/silver")


def stream_silver(spark, tables_dir):
    return _silver_stream(spark, tables_dir).select("article_id", "partition", "offset", "title", "language", "published_at")


def stream_source_counts(spark, tables_dir):
    kept = _silver_stream(spark, tables_dir)
    return gd.articles_per_source(kept, None)


def stream_to_bronze(spark, tables_dir):
    base = run_dir(spark, "stream_bronze")
    sj.stream_to_bronze(topic_records(spark, tables_dir), f"{base}/bronze", f"{base}/checkpoint")
    back = spark.read.schema("source_key string, day date").json(f"{base}/bronze")
    return back.groupBy("source_key", "day").agg(F.count("*").alias("rows"))


def stream_dedup_watermark(spark, tables_dir):
    base = run_dir(spark, "stream_dedup")
    sj.dedup_within_watermark(topic_records(spark, tables_dir), f"{base}/kept", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/kept")


def stream_hourly_volume(spark, tables_dir):
    return sj.hourly_volume(ev.decode(topic_records(spark, tables_dir, stream=False)))


def stream_late_records(spark, tables_dir):
    return sj.late_records(ev.decode(topic_records(spark, tables_dir, stream=False)))


def stream_hourly_volume_live(spark, tables_dir):
    """Records per source and ingestion hour from the live stream, run again for each part that arrives."""
    base = run_dir(spark, "hourly_volume")
    for _ in ev.arrivals(topic_records(spark, tables_dir, stream=False), f"{base}/topic", PARTS):
        sj.hourly_volume_stream(ev.read_topic(spark, path=f"{base}/topic"), f"{base}/counts", f"{base}/checkpoint")
    return sj.read_hourly_volume(spark, f"{base}/counts")


def stream_warehouse_load(spark, tables_dir):
    """Every fact after the stream has loaded the new articles of the topic, with the names it points at."""
    base, folder = run_dir(spark, "stream_warehouse"), tables_dir.rstrip("/")
    stored = {wh.DIM_SOURCE: "wh_sources", wh.DIM_CATEGORY: "wh_categories", wh.FACT: "wh_facts"}
    sink = sw.WarehouseSink({t: f"{folder}/{name}.parquet" for t, name in stored.items()}, base, DEFAULT_AS_OF)
    for _ in ev.arrivals(topic_records(spark, tables_dir, stream=False), f"{base}/topic", PARTS):
        sw.load_stream(ev.read_topic(spark, path=f"{base}/topic"), sink, f"{base}/checkpoint")
    old = read_table(spark, tables_dir, "wh_facts").withColumn("is_new", F.lit(False))
    new = spark.read.parquet(f"{base}/{wh.FACT}").drop("batch_id").withColumn("is_new", F.lit(True))
    facts = old.unionByName(new)
    facts = facts.join(sink.table(spark, wh.DIM_SOURCE).select("source_id", "source_name"), "source_id", "left")
    facts = facts.join(sink.table(spark, wh.DIM_CATEGORY).select("category_id", "category_name"), "category_id", "left")
    return facts.select("article_id", "source_name", "category_name", "date_id", "word_count", "is_new")


def ingest_reconciliation(spark, tables_dir):
    """Per article address, how often the lake and the topic hold it, to send again what one of them lacks."""
    records = ev.decode(topic_records(spark, tables_dir, stream=False))
    return mt.reconcile_deliveries(raw(spark, tables_dir), records.where(ev.quarantine_reason(records).isNull()))
