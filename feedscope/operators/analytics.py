"""Dashboard aggregations over stored posts: term clouds, topic buckets and breakdowns.

Inputs are the post-level tables ``tokens (source, id, tokens)`` and
``labels (source, id, topic_id, topic_label, ...)``. Aggregations dedupe
tokens within a post before exploding, so partial (map-side) aggregation
absorbs hot terms, and every top-k uses a total order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.session import checkpoint_root

KEY_ASC = "key_asc"
KEY_DESC = "key_desc"
COUNT_DESC = "count_desc"


def post_terms(tokens: DataFrame, *keep: str) -> DataFrame:
    """One row per distinct token of each post: ``(*keep, term)``."""
    return tokens.select(*keep, F.explode(F.array_distinct("tokens")).alias("term"))


def term_doc_counts(tokens: DataFrame) -> DataFrame:
    """For each token, the number of posts containing it."""
    return post_terms(tokens).groupBy("term").agg(F.count(F.lit(1)).alias("doc_count"))


def _order(order: str):
    if order == KEY_DESC:
        return [F.col("term").desc()]
    if order == KEY_ASC:
        return [F.col("term").asc()]
    if order == COUNT_DESC:
        return [F.col("doc_count").desc(), F.col("term").asc()]
    raise ValueError(f"unknown order {order!r}")


def content_cloud(counts: DataFrame, size: int = 500, order: str = KEY_DESC) -> DataFrame:
    """The term cloud: ``size`` terms in the panel's order (alphabetically last by default)."""
    return counts.orderBy(*_order(order)).limit(size)


def trending_terms(counts: DataFrame, size: int = 500) -> DataFrame:
    """Terms in the most posts, ranked from 1 (ties by term)."""
    top = counts.orderBy(*_order(COUNT_DESC)).limit(size)
    w = Window.orderBy(*_order(COUNT_DESC))
    # The window runs over at most ``size`` rows.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "doc_count")


def top_terms_per_source(tokens: DataFrame, n: int = 10) -> DataFrame:
    """Per source, the ``n`` terms found in the most posts."""
    counts = post_terms(tokens, "source").groupBy("source", "term").agg(F.count(F.lit(1)).alias("doc_count"))
    w = Window.partitionBy("source").orderBy(F.col("doc_count").desc(), F.col("term").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("source", F.col("rank").cast("int"), "term", "doc_count"))


def kept_labels(labels: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` alphabetically first labels, as ``(topic_label, _kept)``.

    Labels come from the model's keyword lists, so there are at most as many
    as topics and the ordering window runs over a model-sized table.
    """
    distinct = labels.filter(F.col("topic_label").isNotNull()).select("topic_label").distinct()
    return (distinct.withColumn("_r", F.row_number().over(Window.orderBy("topic_label")))
            .filter(F.col("_r") <= size).select("topic_label", F.lit(True).alias("_kept")))


def with_bucket(labels: DataFrame, kept: DataFrame) -> DataFrame:
    """Add ``bucket`` (the label, or null for Other) and ``is_other``; null labels are dropped."""
    return (labels.filter(F.col("topic_label").isNotNull())
            .join(F.broadcast(kept), "topic_label", "left")
            .withColumn("is_other", F.col("_kept").isNull())
            .withColumn("bucket", F.when(F.col("_kept"), F.col("topic_label")))
            .drop("_kept"))


def topic_buckets(labels: DataFrame, size: int = 10) -> DataFrame:
    """Post counts of the first ``size`` labels, plus one Other row (label null) when non-empty."""
    per_label = labels.filter(F.col("topic_label").isNotNull()).groupBy("topic_label").agg(
        F.count(F.lit(1)).alias("n_posts"))
    kept = kept_labels(per_label, size)
    return (with_bucket(per_label, kept)
            .groupBy(F.col("bucket").alias("topic_label"), "is_other")
            .agg(F.sum("n_posts").cast("long").alias("n_posts")))


def unique_terms_by_topic(posts: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Posts and distinct tokens per label; with ``approx`` a HyperLogLog estimate.

    ``posts`` has one row per post with ``topic_label`` and ``tokens``.
    """
    labelled = posts.filter(F.col("topic_label").isNotNull()).select("topic_label", "tokens")
    n_posts = labelled.groupBy("topic_label").agg(F.count(F.lit(1)).alias("n_posts"))
    terms = post_terms(labelled, "topic_label")
    if approx:
        uniq = terms.groupBy("topic_label").agg(
            F.approx_count_distinct("term", rsd).cast("double").alias("unique_terms"))
    else:
        uniq = terms.distinct().groupBy("topic_label").agg(F.count(F.lit(1)).alias("unique_terms"))
    return (n_posts.join(uniq, "topic_label", "left")
            .select("topic_label", "n_posts", F.coalesce("unique_terms", F.lit(0)).alias("unique_terms")))


def _bucketed_posts(labelled: DataFrame, kept: DataFrame) -> DataFrame:
    """Posts with tokens in their bucket.

    The Other bucket has a null label; ``is_other`` keeps it apart from a real
    empty label, so joins use the non-null key ``_bkey``.
    """
    return (with_bucket(labelled, kept).filter(F.size("tokens") > 0)
            .select("bucket", "is_other", F.coalesce("bucket", F.lit("")).alias("_bkey"),
                    F.array_distinct("tokens").alias("tokens")))


def _term_leaves(posts: DataFrame, ranked: DataFrame, terms: int) -> DataFrame:
    """One row per post and leaf: each kept term that the post has, or the null leaf if it has none.

    ``ranked`` numbers the terms of a bucket in ``_r``; at most (topics + 1)
    buckets of ``terms`` terms are kept, a bounded broadcast.
    """
    kept_terms = (ranked.filter(F.col("_r") <= terms)
                  .groupBy("_bkey", "is_other").agg(F.collect_list("term").alias("kept_terms")))
    return (posts.join(F.broadcast(kept_terms), ["_bkey", "is_other"], "left")
            .withColumn("_hits", F.array_intersect("tokens", F.coalesce("kept_terms", F.array().cast("array<string>"))))
            .withColumn("_leaf", F.when(F.size("_hits") > 0, F.col("_hits"))
                        .otherwise(F.array(F.lit(None).cast("string"))))
            .select("bucket", "is_other", F.explode("_leaf").alias("term"), "tokens"))


def common_topic_tuples(posts: DataFrame, topics: int = 10, terms: int = 6) -> DataFrame:
    """Two-level breakdown by count: labels with the most posts, then the terms in most of a bucket's posts.

    ``posts`` has one row per post with ``topic_label`` and ``tokens``. Ties go to
    the smaller text. Leaves carry their posts and distinct tokens, and the
    latter's share of the sum over leaves. A post can be in several leaves.
    """
    labelled = posts.filter(F.col("topic_label").isNotNull()).select("topic_label", "tokens")
    # One row per label, at most as many as topics.
    kept = (labelled.groupBy("topic_label").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), "topic_label").limit(topics).select("topic_label", F.lit(True).alias("_kept")))
    posts = _bucketed_posts(labelled, kept)
    w = Window.partitionBy("_bkey", "is_other").orderBy(F.col("n").desc(), "term")
    ranked = (posts.select("_bkey", "is_other", F.explode("tokens").alias("term")).groupBy("_bkey", "is_other", "term")
              .agg(F.count(F.lit(1)).alias("n")).withColumn("_r", F.row_number().over(w)))
    leaves = _term_leaves(posts, ranked, terms)
    # Posts per leaf and token first: the sums below then run over distinct tokens.
    n_posts = leaves.groupBy("bucket", "is_other", "term").agg(F.count(F.lit(1)).alias("n_posts"))
    tokens = (leaves.select("bucket", "is_other", "term", F.explode("tokens").alias("_tok")).distinct()
              .groupBy("bucket", "is_other", "term").agg(F.count(F.lit(1)).alias("unique_terms"))
              .toDF("_b", "_o", "_t", "unique_terms"))
    total = F.sum("unique_terms").over(Window.partitionBy())
    return (n_posts.join(tokens, F.col("bucket").eqNullSafe(F.col("_b")) & (F.col("is_other") == F.col("_o"))
                         & F.col("term").eqNullSafe(F.col("_t")))
            .select(F.col("bucket").alias("topic_label"), F.col("is_other").alias("topic_other"), "term",
                    F.col("term").isNull().alias("term_other"), "n_posts", "unique_terms",
                    (F.col("unique_terms") / total).cast("double").alias("share")))


def topic_term_breakdown(posts: DataFrame, topics: int = 10, terms: int = 6) -> DataFrame:
    """Two-level breakdown: label buckets, then each bucket's alphabetically last terms.

    ``posts`` has one row per post with ``topic_label`` and ``tokens``. Each
    leaf is sized by the distinct tokens of its posts and shown as a share of
    the sum over leaves. A post can be in several leaves.
    """
    labelled = posts.filter(F.col("topic_label").isNotNull()).select("topic_label", "tokens")
    kept = kept_labels(labelled, topics)
    posts = _bucketed_posts(labelled, kept)
    # The greatest distinct terms of each bucket. The per-bucket limit is
    # applied before the shuffle too, so a hot bucket moves only a few rows.
    w = Window.partitionBy("_bkey", "is_other").orderBy(F.col("term").desc())
    ranked = (posts.select("_bkey", "is_other", F.explode("tokens").alias("term")).distinct()
              .withColumn("_r", F.row_number().over(w)))
    leaves = _term_leaves(posts, ranked, terms)
    sized = (leaves.select("bucket", "is_other", "term", F.explode("tokens").alias("_tok")).distinct()
             .groupBy("bucket", "is_other", "term").agg(F.count(F.lit(1)).alias("unique_terms")))
    # One row per leaf: a bounded table for the total.
    total = F.sum("unique_terms").over(Window.partitionBy())
    return sized.select(F.col("bucket").alias("topic_label"), F.col("is_other").alias("topic_other"),
                        "term", F.col("term").isNull().alias("term_other"), "unique_terms",
                        F.try_divide(F.col("unique_terms"), total).cast("double").alias("share"))


def rare_topics(unique_terms: DataFrame, max_doc_count: int = 1) -> DataFrame:
    """Labels seen in at most ``max_doc_count`` posts, with distinct tokens (0 shown as null) and share."""
    rare = (unique_terms.filter(F.col("n_posts") <= max_doc_count)
            .withColumn("unique_terms", F.when(F.col("unique_terms") != 0, F.col("unique_terms"))))
    total = F.sum("unique_terms").over(Window.partitionBy())
    return rare.select("topic_label", "n_posts", "unique_terms",
                       F.when(total != 0, F.try_divide(F.col("unique_terms"), total)).cast("double").alias("share"))


def share_within(df: DataFrame, group: list[str], count_col: str = "n_posts") -> DataFrame:
    """Add ``share``: each row's count over the sum of its group (on an aggregated table)."""
    return df.withColumn("share", (F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group))).cast("double"))


def topic_share_by_source(assigned: DataFrame) -> DataFrame:
    counts = (assigned.filter(F.col("topic_id").isNotNull())
              .groupBy("source", "topic_id").agg(F.count(F.lit(1)).alias("n_posts")))
    return share_within(counts, ["source"])


def utc_day(col):
    """Calendar day in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def rising_terms_by_day(posts: DataFrame, n: int = 10) -> DataFrame:
    """Per day, the ``n`` terms whose share of posts rose most against the seven days before.

    ``posts`` has one row per post with ``day`` and ``tokens``. The week before counts
    as one period; days without posts in it have no rows. Each post adds one row with a
    null term, so that one pass counts the posts of a day along with its terms.
    """
    checkpoint_root(posts.sparkSession)
    tokens = F.coalesce("tokens", F.array().cast("array<string>"))
    week = Window.partitionBy("term").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    counts = (posts.select("day", F.explode(F.array_append(F.array_distinct(tokens), F.lit(None).cast("string"))).alias("term"))
              .groupBy("day", "term").agg(F.count(F.lit(1)).alias("n_posts"))
              .withColumn("n_before", F.coalesce(F.sum("n_posts").over(week), F.lit(0))).checkpoint())
    days = (counts.filter("term is null and n_before > 0")
            .select("day", F.col("n_posts").alias("day_posts"), F.col("n_before").alias("week_posts")))
    rise = F.round(F.col("n_posts") / F.col("day_posts") - F.col("n_before") / F.col("week_posts"), 9)
    # One row per calendar day, so always small enough to send.
    rising = counts.filter("term is not null").join(F.broadcast(days), "day").withColumn("rise", rise).filter("rise > 0")
    return (top_n_per_group(rising, ["day"], [F.col("rise").desc(), F.col("term").asc()], n)
            .select("day", "rank", "term", "n_posts", "rise"))


def topic_trend_by_day(assigned: DataFrame) -> DataFrame:
    """Daily posts per topic (UTC day of ``ingested_at``) and each topic's share of its day."""
    dated = (assigned.filter(F.col("topic_id").isNotNull())
             .select(utc_day(F.col("ingested_at")).alias("day"), "topic_id"))
    counts = dated.groupBy("day", "topic_id").agg(F.count(F.lit(1)).alias("n_posts"))
    return share_within(counts, ["day"])


def keyword_frequencies(keywords: DataFrame) -> DataFrame:
    """How many posts each predicted keyword occurs in, relative to the most frequent."""
    counts = (keywords.filter(F.col("keywords").isNotNull())
              .select(F.explode(F.array_distinct("keywords")).alias("keyword"))
              .groupBy("keyword").agg(F.count(F.lit(1)).alias("n_posts")))
    # One row per keyword of the model: a bounded table.
    return counts.withColumn("relative", (F.col("n_posts") / F.max("n_posts").over(Window.partitionBy())).cast("double"))


def latest_sample(enriched: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` newest posts across all feeds (ties by source, then id)."""
    return (enriched.orderBy(F.col("ingested_at").desc(), F.col("source").asc(), F.col("id").asc())
            .limit(n).select("source", "id", "ingested_at", "top_keyword"))


def count_documents(df: DataFrame, by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Documents overall (one row) or per bucket."""
    if not by:
        return df.agg(F.count(F.lit(1)).alias("n_docs"))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_docs"))


def top_n_per_group(df: DataFrame, by: list[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (a total order), numbered from 1.

    Spark applies the per-group limit before the shuffle as well, so a hot
    group moves at most ``n`` rows per partition.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)


def percent_of_total(df: DataFrame, metric: str, out: str = "share") -> DataFrame:
    """Each row's share of the metric's sum over all rows (for small, aggregated results)."""
    return df.withColumn(out, F.try_divide(F.col(metric), F.sum(metric).over(Window.partitionBy())).cast("double"))


def union_sources(*frames: DataFrame) -> DataFrame:
    """Query several feeds as one: duplicates kept, missing columns filled with nulls."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def filter_time_range(df: DataFrame, start, end, on: str = "ingested_at") -> DataFrame:
    """Rows with ``start <= on < end``; on the store, apply after the latest version is chosen."""
    return df.filter((F.col(on) >= F.lit(start).cast("timestamp")) & (F.col(on) < F.lit(end).cast("timestamp")))


def filter_posts(df: DataFrame, sources: list[str] | None = None, where=None) -> DataFrame:
    """Scope rows to some feeds and an optional predicate (a Column or SQL text)."""
    out = df if sources is None else df.filter(F.col("source").isin(list(sources)))
    if where is not None:
        out = out.filter(F.expr(where) if isinstance(where, str) else where)
    return out


def id_bucket(df: DataFrame, factor: float, modulus: int = 5, id_col: str = "id_num", out: str = "bucket") -> DataFrame:
    """``(id * factor) % modulus`` with a factor chosen once per job, to spread posts over buckets."""
    return df.withColumn(out, F.pmod(F.col(id_col).cast("double") * F.lit(float(factor)), F.lit(float(modulus))))
