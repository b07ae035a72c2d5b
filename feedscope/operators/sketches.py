"""Bounded-memory summaries for very large feeds.

``frequent_terms`` is a Misra-Gries summary (Misra and Gries, 1982; merged as
in Agarwal et al., 2012, *Mergeable Summaries*): every partition keeps at most
a fixed number of counters; when the table overflows, the count just below
the capacity is subtracted from every counter and non-positive ones are
dropped. A term's summary count is never above its true count and at most
``M / (capacity + 1)`` below it, where ``M`` is the number of (post, term)
occurrences. Summaries of partitions add up with the same guarantee.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counters per unit of average distinct terms per post: the error stays below
# M / (ERROR_FACTOR * M / N) = N / ERROR_FACTOR.
ERROR_FACTOR = 2000
MIN_CAPACITY = 10_000


def _prune(counts: dict, capacity: int) -> None:
    values = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
    cut = int(np.partition(values, len(values) - capacity - 1)[len(values) - capacity - 1])
    for term in [t for t, c in counts.items() if c <= cut]:
        del counts[term]
    for term in counts:
        counts[term] -= cut


def _summarise(batches):
    counts: dict = {}
    posts = occurrences = 0
    for pdf in batches:
        for toks in pdf["tokens"]:
            if toks is None or len(toks) == 0:
                continue
            posts += 1
            for t in set(toks):
                counts[t] = counts.get(t, 0) + 1
                occurrences += 1
        capacity = max(MIN_CAPACITY, ERROR_FACTOR * (occurrences // max(posts, 1) + 1))
        if len(counts) > 2 * capacity:
            _prune(counts, capacity)
    yield pd.DataFrame({"term": list(counts.keys()), "est": list(counts.values())})


def frequent_terms(tokens: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` terms with the greatest estimated post counts, ``(term, est)``, in one pass.

    Memory per partition is bounded by the capacity, whatever the number of
    posts or distinct terms.
    """
    summaries = tokens.select("tokens").mapInPandas(_summarise, "term string, est long")
    merged = summaries.groupBy("term").agg(F.sum("est").alias("est"))
    return merged.orderBy(F.col("est").desc(), F.col("term").asc()).limit(n)
