"""Find benchmark items inside documents, with DataFrame functions only.

A document is contaminated when a window of it, as long as a benchmark item,
shares at least ``similarity`` of its weighted word shingles with the item:

1. Windows: a window that similar can be moved right to its first shared shingle,
   and from there left over a run of shared shingles, and is never less similar for
   it. So only places where such a run begins open a window, and only if enough
   shared shingles follow within the item's length, in whatever order.
2. Search: every window gets a SimHash. Item fingerprints are indexed by eight
   blocks of eight bits with all neighbours a block may have, which finds every
   item within the Hamming radius.
3. Proof: the exact weighted similarity of the two shingle lists decides.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.session import checkpoint_root

SHINGLE = 5
SIMILARITY = 0.8
#: Fingerprints of shingle lists with similarity 0.8 differ in about 10 of 64 bits, and in over 23 once in 100,000.
RADIUS = 23
BLOCKS, BLOCK_BITS = 8, 8
#: Benchmarks with at most this many shingles are sent to all executors (about 30 MB); larger ones are shuffled.
BROADCAST_SHINGLES = 500_000
#: The same for the places where windows open (about 10 MB).
BROADCAST_PLACES = 500_000

# The shingle hashes ``h`` of the array ``words``, bound to a name so that they are computed once; then
# ``weights``, the hashes with repeats numbered, so that set operations count weights, and ``fp``, their
# SimHash: bit b is set when it is set in over half of the hashes.
FINGERPRINTED = f"""inline(transform(
    array(transform(sequence(1, greatest(size(words) - {SHINGLE - 1}, 1)),
                    i -> xxhash64(array_join(slice(words, i, {SHINGLE}), ' ')))),
    h -> named_struct(
        'weights', flatten(flatten(transform(array(array_sort(h)), s -> flatten(transform(
            array(filter(sequence(1, size(s)), i -> i = 1 or get(s, i - 2) <> get(s, i - 1))),
            b -> transform(b, (v, j) -> transform(sequence(1, coalesce(get(b, j + 1), size(s) + 1) - v),
                                                  k -> named_struct('x', get(s, v - 1), 'k', k)))))))),
        'fp', aggregate(transform(sequence(0, 63), b -> if(
            2 * size(filter(h, x -> (shiftright(x, b) & 1L) = 1L)) > size(h), shiftleft(1L, b), 0L)), 0L, (a, x) -> a | x))))"""


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits; punctuation and white space only separate."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def _keys(width: int) -> Column:
    """For each position in ``words``, the hash of the ``width`` words from there on."""
    return F.transform("words", lambda _, i: F.xxhash64(*[F.get("words", i + k) for k in range(width)]))


def _openings(similarity: float) -> Column:
    """The entries of ``shared``, sorted pairs of ``pos`` and ``key``, at which a window of ``n`` words has to open.

    A similar window holds at least ``similarity`` of the item's shingles. One that opens right behind another
    shared shingle is covered by the window before it, unless it holds that shingle a second time.
    """
    need = F.ceil(F.lit(similarity) * (F.col("n") - F.col("width") + 1) - 1e-9).cast("int")

    def opens(at: Column, i: Column) -> Column:
        last = at.pos + F.col("n") - F.col("width")
        before = F.get("shared", i - 1)
        again = F.exists(F.slice("shared", i + 1, F.col("n") - F.col("width") + 1),
                         lambda x: (x.key == before.key) & (x.pos <= last))
        return (F.get("shared", i + need - 1).pos <= last) & ((i == 0) | (before.pos < at.pos - 1) | again)

    return F.filter("shared", opens)


def _block(fp: str) -> Column:
    return F.expr(f"shiftright({fp}, {BLOCK_BITS} * block) & {(1 << BLOCK_BITS) - 1}L")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text",
                   similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``word``, ``similarity``.

    One row for each document and item, with the best window's first word
    position and its similarity. Case and punctuation do not matter. An item of
    fewer than five words is one shingle. Null or wordless texts and items match
    nothing; repeated documents and items give one row; other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.select(F.col(item_col).alias("item_id"), F.filter(_words(item_text_col), lambda w: w != "")
                             .alias("words")).where(F.size("words") > 0).distinct()
    items = items.withColumn("n", F.size("words")).withColumn("width", F.least("n", F.lit(SHINGLE)))
    widths = sorted(r.width for r in items.select("width").distinct().collect())  # five values at most
    # Rows are told apart by id and text; only hashes are spread out, never the words themselves.
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), _words(text_col).alias("words"))
    found = []
    for width in widths or [SHINGLE]:
        anchors = items.where(F.col("width") == width).select(F.xxhash64("words").alias("item"), "n", "width",
                                                              F.posexplode(_keys(width)).alias("at", "key")) \
            .where(F.col("at") <= F.col("n") - width).drop("at").distinct()
        if anchors.count() <= BROADCAST_SHINGLES:
            anchors = F.broadcast(anchors)
        found.append(texts.select("doc_id", "text_key", F.posexplode(_keys(width)).alias("pos", "key")).join(anchors, "key"))
    places = reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_key", "item", "n", "width") \
        .agg(F.array_sort(F.collect_set(F.struct("pos", "key"))).alias("shared")) \
        .select("doc_id", "text_key", "n", F.explode(_openings(similarity).pos).alias("word")) \
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.collect_set(F.struct("word", "n")).alias("places"))
    places = places.checkpoint()
    if (places.agg(F.sum(F.size("places"))).first()[0] or 0) <= BROADCAST_PLACES:
        places = F.broadcast(places)
    hits = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .join(places, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("key"))) \
        .select("doc_id", F.inline(F.flatten(F.transform(F.array(_words("text")), lambda words: F.transform(
            "places", lambda p: F.struct(p.word.alias("word"), F.slice(words, p.word + 1, p.n).alias("words")))))))
    windows = hits.select("doc_id", "word", F.expr(FINGERPRINTED)) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))).withColumn("key", _block("fp"))

    flips = [sum(1 << b for b in bits) for k in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), k)]
    known = items.select("item_id", F.expr(FINGERPRINTED)).select(
        "item_id", F.col("weights").alias("item_weights"), F.col("fp").alias("item_fp"), F.xxhash64("item_id", "weights").alias("item"))
    index = known.select("item", "item_fp", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")) \
        .withColumn("flip", F.explode(F.array(*[F.lit(f).cast("long") for f in flips]))) \
        .select("item", "item_fp", F.col("block").alias("item_block"), _block("item_fp").bitwiseXOR(F.col("flip")).alias("item_key"))
    near = (F.col("block") == F.col("item_block")) & (F.col("key") == F.col("item_key")) \
        & (F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS)
    # The index grows with the benchmark, so it is shuffled, with numbers in place of the items.
    return windows.join(index.hint("merge"), near).select("doc_id", "word", "weights", "item").join(known, "item") \
        .select("doc_id", "item_id", "word", (F.size(F.array_intersect("weights", "item_weights"))
                                              / F.size(F.array_union("weights", "item_weights"))).alias("similarity")) \
        .where(F.col("similarity") >= similarity) \
        .groupBy("doc_id", "item_id").agg(F.max_by("word", F.struct("similarity", -F.col("word"))).alias("word"),
                                          F.max("similarity").alias("similarity"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, that hold no benchmark item. Each row is judged by its text, whatever its id."""
    texts = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    leaked = benchmark_hits(texts, benchmark, "text_key", "text").select(F.col("doc_id").alias("leaked_key")).distinct()
    return docs.join(leaked, F.xxhash64(docs[text_col]) == leaked["leaked_key"], "left_anti")
