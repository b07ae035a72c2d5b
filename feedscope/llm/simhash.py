"""Near-duplicate documents by SimHash, compared on vertical bit planes.

Each document gets a 64-bit fingerprint of its word shingles. Fingerprints that
differ in at most ``radius`` bits are linked, and linked documents form groups.

Comparing fingerprints is bit-sliced: 64 fingerprints lie side by side in one
machine word per bit position, so one XOR compares a bit of one fingerprint with
64 others, and a carry-save counter adds up 64 distances at a time. A block of
64 is dropped as soon as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm.components import component_roots
from feedscope.session import checkpoint_root

SEED = 42
BITS = 64
#: Fingerprints compared together; larger buckets are compared piece by piece.
BUCKET_ROWS = 8192


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text: bit i is set when it is set in over half of the shingle hashes."""
    from xxhash import xxh64_digest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), 65536):
        hashes = b"".join([xxh64_digest(joined[s:e], SEED)
                           for s, e in zip(starts[at:at + 65536], ends[at:at + 65536])])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id``, ``fp`` (the fingerprint as a signed long), ``text_key`` (a hash of the text) per row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64)), batch.column(2)],
                                             ["doc_id", "fp", "text_key"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    return rows.mapInArrow(run, "doc_id long, fp long, text_key long")


def _add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Full adder on bit vectors: sum and carry."""
    half = a ^ b
    return half ^ c, (a & b) | (half & c)


def within_radius(planes: np.ndarray, valid: np.ndarray, prints: np.ndarray, words: np.ndarray,
                  radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare fingerprint ``prints[i]`` with the 64 lanes of word ``words[i]``, for all i at once.

    ``planes[b]`` holds bit b of all lanes; ``valid[i]`` masks the lanes of
    interest. Returns the indices i with a match and their masks of lanes at
    distance ``radius`` or less. The counters start so that distance
    ``radius + 1`` overflows the top one, which marks the lane as too far.
    """
    levels = max(2, int(radius).bit_length())
    start = 2 ** levels - 1 - radius
    live = np.arange(len(prints))
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    counters = [np.full(len(prints), full if start >> k & 1 else 0, np.uint64) for k in range(levels)]
    alive = valid.copy()
    one = np.uint64(1)
    for first in range(0, BITS, 4):
        differ = [planes[b][words] ^ (np.uint64(0) - ((prints >> np.uint64(b)) & one)) for b in range(first, first + 4)]
        counters[0], carry = _add(counters[0], differ[0], differ[1])
        counters[0], more = _add(counters[0], differ[2], differ[3])
        counters[1], carry = _add(counters[1], carry, more)
        for k in range(2, levels):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        alive &= ~carry
        if first % 8 == 4:
            keep = alive != 0
            if not keep.all():
                live, prints, words, alive = live[keep], prints[keep], words[keep], alive[keep]
                counters = [c[keep] for c in counters]
    return live, alive


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lower the labels of linked rows to the smallest label they can reach."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, labels[side], low)
        new = new[new]
        if (new == labels).all():
            break
        labels = new
    return labels


def link_buckets(prints: np.ndarray, buckets: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Link fingerprints of the same bucket; rows must be sorted by bucket.

    Returns pairs (smallest member, member) that connect each group of linked
    fingerprints, at most one pair for each row, never all pairs.
    """
    same = buckets[1:] == buckets[:-1]
    shared = np.r_[False, same] | np.r_[same, False]
    prints, buckets = prints[shared], buckets[shared]
    n = len(prints)
    if not n:
        return prints, prints
    heads = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    sizes = np.diff(np.r_[heads, n])
    lanes = (sizes + 63) // 64
    word_of = np.repeat(np.cumsum(lanes) - lanes, sizes)
    rank = np.arange(n) - np.repeat(heads, sizes)
    slot = word_of * 64 + rank
    total = int(lanes.sum())
    row_at = np.full(total * 64, -1, np.int64)
    row_at[slot] = np.arange(n)
    spread = np.zeros(total * 64, np.uint64)
    spread[slot] = prints
    planes = np.stack([np.packbits(((spread >> np.uint64(b)) & np.uint64(1)).astype(np.uint8), bitorder="little")
                       .view(np.uint64) for b in range(BITS)])
    used = np.packbits((row_at >= 0).astype(np.uint8), bitorder="little").view(np.uint64)
    # Each row meets the words from its own to the last of its bucket; in its own word, only the lanes after it.
    own = slot // 64
    meets = np.repeat(np.cumsum(lanes), sizes) - own
    labels = np.arange(n)
    done = np.cumsum(meets)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + (1 << 17), "right")))
        count = meets[at:to]
        rows = np.repeat(np.arange(at, to), count)
        step = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
        words = own[rows] + step
        after = np.uint64(0xFFFFFFFFFFFFFFFE) << (slot[rows] % 64).astype(np.uint64)
        valid = np.where(step == 0, used[words] & after, used[words])
        found, masks = within_radius(planes, valid, prints[rows], words, radius)
        for part in range(0, len(found), 1 << 15):
            some, bits = found[part:part + (1 << 15)], masks[part:part + (1 << 15)]
            i, lane = np.nonzero(np.unpackbits(bits.view(np.uint8), bitorder="little").reshape(-1, 64))
            labels = _merge(labels, rows[some[i]], row_at[words[some[i]] * 64 + lane])
        at = to
    linked = np.flatnonzero(labels != np.arange(n))
    return prints[labels[linked]], prints[linked]


def _bucket_keys(agree: int, radius: int) -> F.Column:
    """Keys under which fingerprints within the radius must meet.

    The bits are cut into ``radius + agree`` blocks. At most ``radius`` blocks
    can hold a difference, so ``agree`` of them are equal: one key for each
    choice of ``agree`` blocks finds every pair.
    """
    cuts = np.linspace(0, BITS, radius + agree + 1).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts[:-1], cuts[1:])]
    keys = []
    for k, chosen in enumerate(combinations(blocks, agree)):
        mask = sum(chosen)
        mask = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(mask).cast("long"))))
    return F.array(*keys)


def linked_fingerprints(distinct: DataFrame, radius: int = 4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints ``fp`` within the radius (no pair list).

    Candidates meet in buckets of equal bit blocks; the larger the table, the
    more blocks must agree, which changes the work, not the links. A bucket above
    ``bucket_rows`` is cut into pieces, and every two pieces are compared in a
    group of their own, so one crowded bucket spreads over many tasks.
    """
    size = distinct.count()
    agree = 1 if size < 1 << 20 else 2 if size < 1 << 28 else 3
    keys = distinct.select("fp", F.explode(_bucket_keys(agree, radius)).alias("bucket"))
    crowded = keys.groupBy("bucket").count().where(F.col("count") > bucket_rows) \
        .select("bucket", F.ceil(F.col("count") / bucket_rows).cast("int").alias("pieces"))
    keys = keys.join(crowded, "bucket", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    keys = keys.select("fp", "bucket", F.pmod(F.xxhash64("fp", F.lit("piece")), "pieces").cast("int").alias("piece"),
                       F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other"))
    keys = keys.select("fp", F.xxhash64("bucket", F.least("piece", "other"), F.greatest("piece", "other"))
                       .alias("meeting"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def link(prints, meetings):
            low, high = link_buckets(prints.view(np.uint64), meetings, radius)
            return pa.RecordBatch.from_arrays([pa.array(low.view(np.int64)), pa.array(high.view(np.int64))], ["a", "b"])

        held = [np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in batches:
            held = [np.concatenate([h, batch.column(k).to_numpy(zero_copy_only=False)]) for k, h in enumerate(held)]
            whole = int(np.searchsorted(held[1], held[1][-1])) if len(held[1]) else 0
            if whole >= 20_000:  # all but the last, perhaps unfinished, bucket
                yield link(held[0][:whole], held[1][:whole])
                held = [h[whole:] for h in held]
        if len(held[0]):
            yield link(*held)

    return keys.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    radius: int = 4) -> DataFrame:
    """Group near-duplicate documents: ``doc_id``, ``fp``, ``component_id``, ``group``, ``text_key`` for every input row.

    ``component_id`` is the smallest document id that can be reached over
    links. Texts without a word share fingerprint zero and link like any other;
    a null text counts as empty. Repeated rows are kept. A row with a null id
    gets the group's smallest id. ``group`` numbers the groups, also those without
    any id, and ``text_key`` is a hash of the text. Other columns of ``docs`` are not read.
    Exact copies share one fingerprint and are compared once.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(linked_fingerprints(distinct.select("fp"), radius)).checkpoint()
    rooted = distinct.join(roots, distinct.fp == roots.node, "left") \
        .select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id", F.col("root").alias("group"))
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id", "group", "text_key")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """The documents, all columns kept, with one row for each group of near-duplicates: that with the smallest id.

    Rows are told apart by id and text, so rows that share an id, or have none, are
    judged on their own. A row without an id stays only if no row of its group has one;
    repeated rows leave one.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, radius).select("doc_id", "group", "text_key").checkpoint()
    first = groups.groupBy("group").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")).alias("first"),
                                        F.count("*").alias("n")).where("n > 1")
    others = groups.join(first, "group").where(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                                                 & (F.col("text_key") == F.col("first.text_key"))))
    others = others.select(F.col("doc_id").alias("other_id"), F.col("text_key").alias("other_key")).distinct()
    kept = docs.join(others, docs[id_col].cast("long").eqNullSafe(others["other_id"])
                     & (F.xxhash64(docs[text_col]) == others["other_key"]), "left_anti")
    repeated = not groups.groupBy("doc_id", "text_key").count().where("count > 1").isEmpty()
    return kept.dropDuplicates([id_col, text_col]) if repeated else kept


def fingerprint_hex(fp: F.Column) -> F.Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(fp)), 16, "0")
