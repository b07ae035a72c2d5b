"""Handing enriched posts to a search index: one index per feed, documents keyed by post id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _epoch_millis(col):
    return F.when(col.isNotNull(), F.unix_millis(col))


def index_fields(arrival: bool = True) -> list[Column]:
    """The fields of a post's document in the index; posts straight from captures have no broker time."""
    timestamp = [_epoch_millis(F.col("ingested_at")).alias("timestamp")] if arrival else []
    return [*timestamp, F.col("id"), F.col("source").alias("topic"), _epoch_millis(F.col("created_at")).alias("created_at"), F.col("content"),
            F.col("topic_label").alias("predicted_topic"), F.col("top_keyword").alias("highest_topic")]


def bulk_actions(posts: DataFrame, arrival: bool = True) -> DataFrame:
    """``(index, doc_id, action, document)``: bulk ``index`` operations, nulls written as JSON null."""
    document = F.struct(*index_fields(arrival))
    action = F.struct(F.struct(F.col("source").alias("_index"), F.col("id").alias("_id")).alias("index"))
    return posts.select(F.col("source").alias("index"), F.col("id").alias("doc_id"),
                        F.to_json(action, _JSON_OPTIONS).alias("action"),
                        F.to_json(document, _JSON_OPTIONS).alias("document"))


def index_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The operations that turn one exported state of the indexes into another, as ``bulk_actions`` rows.

    Documents that are only in the old state are deleted; new and altered ones are sent whole; equal
    ones are left out. Applying the operations twice gives the same indexes.
    """
    old = before.select("index", "doc_id", F.col("document").alias("_old"))
    delete = F.struct(F.struct(F.col("index").alias("_index"), F.col("doc_id").alias("_id")).alias("delete"))
    return (old.join(after, ["index", "doc_id"], "full").filter(~F.col("_old").eqNullSafe(F.col("document")))
            .select("index", "doc_id", F.coalesce("action", F.to_json(delete, _JSON_OPTIONS)).alias("action"), "document"))


def write_bulk_files(actions: DataFrame, path: str) -> None:
    """Bulk request bodies as text, one folder per index: an action line, then its document line."""
    lines = actions.select("index", F.concat_ws("\n", "action", "document").alias("value"))
    lines.write.mode("overwrite").partitionBy("index").text(path)


def write_search_index(posts: DataFrame, options: dict) -> None:
    """Write through the search-index connector, when it is on the classpath.

    ``options`` carries the connector settings (nodes, port, resource); the
    document id is the post id and the operation ``index``, so a newer
    version replaces the older one. Sends the same fields as ``bulk_actions``.
    """
    (posts.select(*index_fields()).write.format("es").options(**{"es.mapping.id": "id", "es.write.operation": "index", **options})
     .mode("append").save())
