"""Mix sources to target weights as fixed-length blocks of words.

The words of a source form one stream, cut into blocks of equal length. Its target
says how many words the mix takes; they are taken in whole passes over the blocks and
a part of one more pass, every pass in another pseudorandom order. A multinomial draw
spreads the blocks of a source over the output shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.session import checkpoint_root

#: White space that separates words: space and the characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
#: A source's documents stand in the order of a hash, dealt over as many parts as its leading bits tell apart.
PART_BITS = 12
#: The mix repeats a source at most this often.
MAX_PASSES = 3


def word_count(text: str) -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")


def permuted(index: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1, or its inverse, evaluated at ``index``.

    A four-round Feistel network on the next even number of bits; values outside
    the range go through it again until they fall inside.
    """
    half = max(1, (int(n - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(seed).integers(1, 1 << 63, 4, dtype=np.uint64)

    def step(x):
        left, right = x >> np.uint64(half), x & mask
        for k in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ mixed(left, k), left
            else:
                left, right = right, left ^ mixed(right, k)
        return left << np.uint64(half) | right

    def mixed(x, k):
        h = (x + k) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
        h = h * np.uint64(0xBF58476D1CE4E5B9)
        return (h >> np.uint64(32)) & mask

    out = step(np.asarray(index, np.uint64))
    while (outside := out >= n).any():
        out[outside] = step(out[outside])
    return out.astype(np.int64)


def _target_level(sources: DataFrame) -> DataFrame:
    """Add ``target``: words for each source by weight, none above ``MAX_PASSES`` times its size.

    Sources are filled in the order of their limit for each unit of weight. While
    a source's limit lies below the level that the rest of the words would reach,
    it is full, and its excess raises the level of the others.
    """
    before = Window.orderBy(F.col("limit") / F.col("weight"), "s").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return sources.withColumn("limit", MAX_PASSES * F.col("source_size")) \
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))) \
        .withColumn("target", F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight")))


def _slots(s: int, size: int, target: float, block: int, seed: int) -> tuple[int, int]:
    """Number of blocks that a source gives to the mix, and the words taken from the last of them."""
    words, blocks = int(round(target)), -(-size // block)
    if not words:
        return 0, 0
    passes, rest = divmod(words, size)
    if not rest:
        return passes * blocks, block if blocks > 1 else size
    short = size - (blocks - 1) * block
    at = int(permuted(np.array([blocks - 1]), blocks, seed + 7919 * s + passes, inverse=True)[0])
    missing = block - short if rest > at * block else 0  # the short block comes before the end
    count = -(-(rest + missing) // block)
    last = rest + missing - (count - 1) * block
    return passes * blocks + count, min(last, short) if count == at + 1 and missing == 0 else last


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
                seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Plan the mix. Returns the rows and the pieces.

    Rows: ``row``, ``doc_id``, ``text_key`` (a hash of source and text), ``source``,
    ``size`` (words), ``source_size``, ``target`` (words for the source), one for each
    input row. Pieces: ``shard``, ``slot`` (block position in its source's order),
    ``row``, ``first_word``, ``n_words``: what the mix takes, repeats included.

    Sources, ordered by code point with null as the last one, weigh 1, 2, 3, 1, ...
    and share the corpus size; a source gives at most three times its size and
    exactly its target, rounded to a word. Null and wordless texts give no piece.
    A source's words stand in an order made from id, source and text alone, so reruns agree
    however the input is split; of repeated rows, which are equal, any may come first.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
                       F.xxhash64(source_col, text_col).alias("text_key")) \
        .withColumn("place", F.xxhash64("doc_id", "text_key")).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("s", F.row_number().over(by_name) - 1).withColumn("weight", F.col("s") % 3 + 1)
    sources = _target_level(sources).select("s", "source", "source_size", "target").checkpoint()
    named = rows.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    # First word of each row in its source's stream: within a part, then over the parts.
    named = named.withColumn("part", F.shiftright("place", 64 - PART_BITS))
    parts = named.groupBy("s", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("s").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("s", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("s", "part").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, -1)
    spans = named.select("s", "part", "row", "size", F.coalesce(F.sum("size").over(inside), F.lit(0)).alias("start")) \
        .where("size > 0").join(parts, ["s", "part"]).withColumn("start", F.col("start") + F.col("part_start"))
    cut = spans.withColumn("block", F.explode(F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"))) \
        .withColumn("from", F.greatest("start", F.col("block") * block_words)) \
        .withColumn("to", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)) \
        .select("s", "block", "row", (F.col("from") - F.col("start")).alias("first_word"),
                (F.col("from") - F.col("block") * block_words).alias("at"), (F.col("to") - F.col("from")).alias("length"))

    total = sources.agg(F.sum("source_size")).first()[0] or 0
    shards = max(1, -(-total // (block_words * shard_blocks)))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per source, how many of its blocks each shard gets."""
        for batch in batches:
            for s, size, target in zip(batch["s"], batch["source_size"], batch["target"]):
                count, last = _slots(int(s), int(size), float(target), block_words, seed)
                drawn = np.random.default_rng([seed, int(s)]).multinomial(count, np.full(shards, 1 / shards))
                first = np.cumsum(drawn) - drawn
                some = np.flatnonzero(drawn)
                yield pd.DataFrame({"s": s, "shard": some, "first": first[some], "count": drawn[some], "slots": count,
                                    "last": last, "blocks": -(-int(size) // block_words)})

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Map the slots of a source and shard to blocks, through the order of their pass."""
        for batch in batches:
            for r in batch.itertuples():
                slot = np.arange(r.first, r.first + r.count)
                block = np.empty(len(slot), np.int64)
                for turn in range(slot[0] // r.blocks, slot[-1] // r.blocks + 1):
                    now = slot // r.blocks == turn
                    block[now] = permuted(slot[now] % r.blocks, r.blocks, seed + 7919 * r.s + turn)
                yield pd.DataFrame({"s": r.s, "shard": r.shard, "slot": slot, "block": block,
                                    "limit": np.where(slot == r.slots - 1, r.last, block_words)})

    slots = sources.where("source_size > 0").select("s", "source_size", "target") \
        .mapInPandas(draw, "s int, shard long, first long, count long, slots long, last long, blocks long") \
        .repartition("s", "shard").mapInPandas(place, "s int, shard long, slot long, block long, limit long")
    pieces = cut.join(slots.hint("merge"), ["s", "block"]) \
        .withColumn("n_words", F.least("length", F.col("limit") - F.col("at"))).where("n_words > 0") \
        .select("shard", "slot", "row", "first_word", "n_words")
    return named.select("row", "doc_id", "text_key", "source", "size", "source_size", "target"), pieces


def taken_words(rows: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add to each row ``taken``, the words that the mix takes from it."""
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return rows.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: for each piece, the columns of its document with the piece's text, and ``shard``, ``slot``.

    Rows are told apart by id, source and text; of repeated rows, one carries the pieces of all. Where the
    documents have a column named ``shard`` or ``slot``, it stays, and the mix's own gets an underscore in front.
    """
    rows, pieces = mix_sources(docs, id_col, text_col, source_col)
    chosen = pieces.join(rows.select("row", "doc_id", "text_key"), "row") \
        .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("shard", "slot", "first_word", "n_words")).alias("pieces"))
    if not rows.groupBy("doc_id", "text_key").count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates([id_col, source_col, text_col])
    # The document travels as one value, so that its column names cannot meet those of the mix.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("doc"), F.col(text_col).alias("text"),
                        F.col(id_col).alias("own_id"), F.xxhash64(source_col, text_col).alias("own_key"))
    # Words with the white space behind them, so that pieces keep the text's own lines.
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_key") == F.col("text_key"))
    taken = whole.join(chosen, same).select("doc", words.alias("words"), "pieces").select("doc", "words", F.inline("pieces"))
    text = F.array_join(F.slice("words", (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")), "")
    columns = [text.alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns]
    for name in ("shard", "slot"):
        free = name
        while free in docs.columns:
            free = "_" + free
        columns.append(F.col(name).alias(free))
    return taken.select(*columns)
