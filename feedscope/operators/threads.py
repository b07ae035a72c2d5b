"""Conversations: posts linked by replies, found by following each post's replies upwards.

Every post knows the post it answers, so no pairs are built. Each round doubles how far a post looks
up, so a chain of n replies takes about log2(n) rounds of one join on the post key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.session import checkpoint_root

KEY = ["source", "id"]


def _doubled(steps: DataFrame) -> DataFrame:
    """Let each row of ``source, id, up, far, low`` look as far again as its ``up`` does; ``ended`` rows found no further."""
    above = steps.select("source", F.col("id").alias("up"), F.col("up").alias("_up"), F.col("far").alias("_far"),
                         F.col("low").alias("_low"))
    return (steps.join(above, ["source", "up"], "left")
            .select("source", "id", F.coalesce("_up", "up").alias("up"), (F.col("far") + F.coalesce("_far", F.lit(0))).alias("far"),
                    F.least("low", "_low").alias("low"), F.col("_up").isNull().alias("ended")))


def _climb(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(roots, circling)``: where following the replies ends, and the posts for which it never does.

    While any post still has a way to go, the post nearest to the end arrives in each round. So a round
    in which none arrives proves that all that are left go round in circles.
    """
    left, n_left = steps, None
    while True:
        left = _doubled(left if n_left is None else left.drop("ended")).checkpoint()
        going = left.filter(~F.col("ended")).count()
        if going in (0, n_left):
            return left.filter("ended"), left.filter(~F.col("ended")).select(*KEY)
        n_left = going


def _circle_roots(steps: DataFrame) -> DataFrame:
    """The smallest id of every circle, from the replies of posts that lead into one."""
    # Posts that others still reach after enough steps are those on the circles.
    far, n_reached = steps, None
    while True:
        far = _doubled(far).drop("ended").checkpoint()
        reached = far.select("source", F.col("up").alias("id")).distinct()
        n = reached.count()
        if n == n_reached:
            break
        n_reached = n
    circle = steps.join(reached, KEY, "left_semi").checkpoint()
    while True:
        wider = _doubled(circle).drop("ended").checkpoint()
        same = wider.join(circle.select(*KEY, F.col("low").alias("_before")), KEY).filter("low != _before").isEmpty()
        circle = wider
        if same:
            return circle.select("source", F.col("low").alias("id")).distinct()


def reply_roots(posts: DataFrame) -> DataFrame:
    """``source, id, root_id, depth`` for each post: where its replies lead, and over how many.

    ``posts`` has one row for each ``(source, id)`` and ``reply_to``, null for posts that answer none. The
    root may be a post that is not there. Of a circle, the smallest id is the root, and its own reply
    does not count.
    """
    checkpoint_root(posts.sparkSession)
    steps = posts.filter(F.col("reply_to").isNotNull()).select(
        *KEY, F.col("reply_to").alias("up"), F.lit(1).alias("far"), F.col("id").alias("low")).checkpoint()
    found, circling = _climb(steps)
    if not circling.isEmpty():
        rest = steps.join(circling, KEY, "left_semi").checkpoint()
        opened, _ = _climb(rest.join(_circle_roots(rest), KEY, "left_anti").checkpoint())
        found = found.unionByName(opened)
    found = found.select(*KEY, F.col("up").alias("root_id"), F.col("far").alias("depth"))
    return (posts.select(*KEY).join(found, KEY, "left")
            .select(*KEY, F.coalesce("root_id", "id").alias("root_id"), F.coalesce("depth", F.lit(0)).alias("depth")))


def conversations(posts: DataFrame) -> DataFrame:
    """One row for each conversation of at least two posts, with its root, size, depth, time span and topics.

    ``posts`` has ``source, id, reply_to, ingested_at, topic_id``, one row for each post.
    """
    placed = posts.select(*KEY, "ingested_at", "topic_id").join(reply_roots(posts), KEY)
    return (placed.groupBy("source", "root_id")
            .agg(F.max(F.col("id") == F.col("root_id")).alias("root_stored"), F.count(F.lit(1)).alias("n_posts"),
                 F.max("depth").cast("int").alias("depth"), F.min("ingested_at").alias("started_at"),
                 F.max("ingested_at").alias("last_at"), F.array_sort(F.collect_set("topic_id")).alias("topic_ids"))
            .filter(F.col("n_posts") > 1))
