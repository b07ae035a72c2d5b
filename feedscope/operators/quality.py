"""Feed health and store reports: payload classes, repeats, edits, volumes and lag.

Payloads are classified before records are deduplicated, so the shuffles
below carry small fixed-width columns (codes, hashes, times), never payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions import payloads as P
from feedscope.operators import records as R
from feedscope.operators.analytics import utc_day

_CLASS_CODES = {P.EMPTY: 0, P.NON_OBJECT: 1, P.MALFORMED: 2, P.OBJECT: 3}


def _class_code(cls):
    expr = None
    for name, code in _CLASS_CODES.items():
        expr = (F.when(cls == name, F.lit(code)) if expr is None else expr.when(cls == name, F.lit(code)))
    return expr


def record_summary(records: DataFrame) -> DataFrame:
    """One row per distinct record: copies, broker time, class code and a missing-id flag."""
    classified = R.with_payload_class(records)
    no_id = ((F.col("payload_class") == P.OBJECT)
             & P.field_text(F.col("_payload"), "id").isNull()).cast("int")
    return (classified.select(*R.RECORD_KEY, "ingested_at", _class_code(F.col("payload_class")).alias("code"),
                              no_id.alias("no_id"))
            .groupBy(*R.RECORD_KEY)
            .agg(F.count(F.lit(1)).alias("n_copies"), F.max("ingested_at").alias("ingested_at"),
                 F.max("code").alias("code"), F.max("no_id").alias("no_id")))


def payload_quality_report(records: DataFrame) -> DataFrame:
    """Per source and UTC day: rows, records, repeats, payload classes and objects without id."""
    per_record = record_summary(records)

    def n_class(name):
        return F.sum((F.col("code") == _CLASS_CODES[name]).cast("long"))

    return (per_record.groupBy("source", utc_day(F.col("ingested_at")).alias("day"))
            .agg(F.sum("n_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_records"),
                 n_class(P.OBJECT).alias("n_object"), n_class(P.NON_OBJECT).alias("n_non_object"),
                 n_class(P.MALFORMED).alias("n_malformed"), n_class(P.EMPTY).alias("n_empty"),
                 F.sum("no_id").cast("long").alias("n_no_id"))
            .withColumn("n_repeated_rows", F.col("n_rows") - F.col("n_records"))
            .select("source", "day", "n_rows", "n_records", "n_repeated_rows", "n_object",
                    "n_non_object", "n_malformed", "n_empty", "n_no_id"))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Per source: repeated rows, and records whose payload bytes repeat another record's.

    Payload identity is the SHA-256 digest of its bytes, so only 32 bytes per
    record are shuffled.
    """
    per_record = (records.select(*R.RECORD_KEY, F.sha2(F.col("value"), 256).alias("digest"))
                  .groupBy(*R.RECORD_KEY)
                  .agg(F.count(F.lit(1)).alias("n_copies"), F.max("digest").alias("digest")))
    return (per_record.groupBy("source")
            .agg(F.sum("n_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_records"),
                 F.count("digest").alias("n_values"), F.count_distinct("digest").alias("n_distinct_values"))
            .select("source", "n_rows", "n_records", (F.col("n_rows") - F.col("n_records")).alias("n_repeated_rows"),
                    "n_values", "n_distinct_values",
                    (F.col("n_values") - F.col("n_distinct_values")).alias("n_redelivered")))


def post_edit_history(records: DataFrame) -> DataFrame:
    """Per post: distinct records, distinct contents (null is one value), first and last broker time.

    Contents are compared by SHA-256 digest. The rows are hash-partitioned by
    the post key once; both aggregations below reuse that partitioning.
    """
    posts = R.parse_posts(records, distinct=False).filter(F.col("id").isNotNull())
    per_record = (posts.select("source", "id", "kafka_partition", "kafka_offset", "ingested_at",
                               F.sha2(F.col("content"), 256).alias("digest"))
                  .repartition("source", "id")
                  .groupBy("source", "id", "kafka_partition", "kafka_offset")
                  .agg(F.max("ingested_at").alias("ingested_at"), F.max("digest").alias("digest"),
                       F.max(F.col("digest").isNull().cast("int")).alias("null_content")))
    return (per_record.groupBy("source", "id")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 (F.count_distinct("digest") + F.max("null_content")).cast("long").alias("n_contents"),
                 F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen"))
            .withColumn("edited", F.col("n_contents") > 1))


def list_sources(latest: DataFrame) -> DataFrame:
    """Sources with at least one stored post, and their number of posts."""
    return latest.groupBy("source").agg(F.count(F.lit(1)).alias("n_posts"))


def posts_in_time_range(latest: DataFrame, start, end, on: str = "ingested_at") -> DataFrame:
    """Half-open range ``[start, end)`` on ``on``, applied after the latest version is chosen."""
    return latest.filter((F.col(on) >= F.lit(start).cast("timestamp")) & (F.col(on) < F.lit(end).cast("timestamp")))


def post_counts_by_source_day(latest: DataFrame) -> DataFrame:
    has_content = (F.col("content").isNotNull() & (F.length("content") > 0)).cast("long")
    return (latest.groupBy("source", utc_day(F.col("ingested_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_posts"), F.sum(has_content).alias("n_with_content")))


def ingest_lag_by_source(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Seconds from creation to ingestion per source: exact count and maximum, sketched quantiles.

    ``percentile_approx`` keeps a bounded summary per source, with a rank error
    of at most ``n / accuracy``.
    """
    lag = ((F.unix_micros("ingested_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)).alias("lag")
    lags = latest.filter(F.col("created_at").isNotNull()).select("source", lag)
    return (lags.groupBy("source")
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.percentile_approx("lag", 0.5, accuracy).alias("lag_p50"),
                 F.percentile_approx("lag", 0.95, accuracy).alias("lag_p95"),
                 F.max("lag").alias("lag_max")))
