"""Mine phrases whose words occur together more often than their parts suggest.

Counting follows dynamic itemset counting. The texts are dealt over shards that are
scanned in turn, again and again. Single words are counted from the first scan on; a
longer phrase joins in as soon as its first and its last words (all but one) have
reached the threshold, and leaves after one full cycle, so every phrase is counted
exactly once in every shard and phrases of all lengths are counted side by side. What
stays below the threshold after its cycle is forgotten.

Which phrases reached the threshold is kept in a table of hash slots of fixed size,
not in a list that grows with the texts. Two phrases in one slot can only start a
phrase too early, never too late: the few needless counts fall below the threshold
or are as exact as the others.

Most phrases are rare, so counts travel and are kept in packs: one row holds many
phrases in order, compressed.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.session import scratch_dir

#: Hash slots for each phrase length. More frequent phrases than this only make the early choice less sharp.
SLOTS = 1 << 22
#: Bytes of text counted at once inside a task; a longer text is counted alone.
CHUNK_BYTES = 8 << 20
#: Bytes of text whose phrases are added up in one group; there are as many groups as the texts need.
GROUP_BYTES = 32 << 20
_NEVER = 255
_PACKED = "lang string, words int, part int, pack binary"
_TALLY = f"{_PACKED}, reached array<int>"
_PACK = pa.schema([("phrases", pa.string()), ("n", pa.list_(pa.int64())), ("until", pa.list_(pa.uint8()))])


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``CHUNK_BYTES`` of text each."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype="int64")
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], "int32"), values)


def _pack(phrases: pa.Array, n: np.ndarray, until: np.ndarray) -> bytes:
    """Phrases, their counts and the last scans that count them, as one compressed value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _PACK, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(pa.RecordBatch.from_arrays(
            [pc.binary_join(_one_list(phrases), "\n"), _one_list(pa.array(n, "int64")), _one_list(pa.array(until, "uint8"))], schema=_PACK))
    return sink.getvalue().to_pybytes()


def _unpack(pack: pa.BinaryScalar) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    batch = pa.ipc.open_stream(pack.as_buffer()).read_next_batch()
    n, until = (pc.list_flatten(batch[c]).to_numpy() for c in ("n", "until"))
    return pc.list_flatten(pc.split_pattern(batch["phrases"], "\n"))[:len(n)], n, until


def _hash_on(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that go on with one more word each."""
    return (hashes * 31_337 + words) & 0xFFFFFFFF


def _count_chunk(texts: pa.Array, langs: pa.Array, reached: np.ndarray, scan: int, shards: int, parts: int) -> Iterator[tuple]:
    """Packed counts of the phrases that are active in this scan: language, words, part, pack."""
    # A full stop stands for every end of a piece: it cannot occur inside a word.
    marked = pc.replace_substring_regex(pc.ascii_lower(texts), "[.,;:!?\n-\r]+", " . ")
    tokens = pc.ascii_split_whitespace(pc.binary_join_element_wise(marked, pa.scalar("."), " "))
    flat = pc.list_flatten(tokens)
    real = pc.not_equal(flat, "")
    lang = langs.dictionary_encode()
    lang_of = lang.indices.to_numpy()[pc.list_parent_indices(tokens).filter(real).to_numpy()].astype("int64")
    coded = flat.filter(real).dictionary_encode()
    order = pc.sort_indices(coded.dictionary)  # numbers that sort like the words
    vocabulary, rank = coded.dictionary.take(order), np.argsort(order.to_numpy())
    word = rank[coded.indices.to_numpy()]
    word_hash = np.fromiter((crc32(w.as_buffer()) for w in vocabulary), "int64", len(vocabulary))[word]
    inside = word != pc.index(vocabulary, ".").as_py()
    if scan < shards:
        for code, n in enumerate(np.bincount(lang_of[inside], minlength=len(lang.dictionary))):
            yield lang.dictionary[code].as_py(), 0, 0, _pack(pa.array([""]), [n], [_NEVER])

    seeds = np.array([crc32(w.as_buffer()) for w in lang.dictionary], "int64")
    hashes, whole = _hash_on(seeds[lang_of], word_hash), inside  # of the phrase that starts at each word
    for words in range(1, len(reached) + 2):
        if words == 1:
            until = np.full(len(word), shards - 1)
        else:
            slots = hashes % SLOTS
            until = np.maximum(reached[words - 2][slots[:-1]], reached[words - 2][slots[1:]]).astype("int64") + shards
            whole = whole[:-1] & inside[words - 1:]
            hashes = _hash_on(hashes[:-1], word_hash[words - 1:])
        at = np.flatnonzero(whole & (scan <= until) & (until < scan + shards))
        if not len(at):
            continue
        key = lang_of[at] * parts + hashes[at] % parts
        for offset in range(words):
            key = np.unique(key, return_inverse=True)[1] * len(vocabulary) + word[at + offset]
        _, first, n = np.unique(key, return_index=True, return_counts=True)
        first = at[first]
        phrases = pc.binary_join_element_wise(*[vocabulary.take(pa.array(word[first + offset])) for offset in range(words)], " ")
        group = lang_of[first] * parts + hashes[first] % parts
        bounds = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
        for low, high in zip(bounds[:-1], bounds[1:]):
            yield (lang.dictionary[group[low] // parts].as_py(), words, int(group[low] % parts),
                   _pack(phrases.slice(low, high - low), n[low:high], until[first[low:high]]))


def _add_up(packs: pa.ChunkedArray, lang: str, words: int, scan: int, min_count: int, max_words: int) -> tuple[bytes, list[int]]:
    """One pack for all packs of a group, without phrases that stayed rare, and the slots of the frequent ones, counted from one."""
    parts = [_unpack(pack) for pack in packs]
    coded = pa.chunked_array([p for p, _, _ in parts]).combine_chunks().dictionary_encode()
    place, phrases = coded.indices.to_numpy(), coded.dictionary
    n, until = np.zeros(len(phrases), "int64"), np.zeros(len(phrases), "uint8")
    np.add.at(n, place, np.concatenate([n for _, n, _ in parts]))
    until[place] = np.concatenate([u for _, _, u in parts])
    kept = np.flatnonzero((n >= min_count) | (until > scan))
    phrases, n, until = phrases.take(pa.array(kept)), n[kept], until[kept]
    order = pc.sort_indices(phrases)
    slots = []
    if 0 < words < max_words:
        for phrase in phrases.filter(pa.array((n >= min_count) & (until >= scan))).to_pylist():
            value = crc32(lang.encode())
            for word in phrase.split(" "):
                value = _hash_on(value, crc32(word.encode()))
            slots.append(value % SLOTS + 1)
    return _pack(phrases.take(order), n[order.to_numpy()], until[order.to_numpy()]), slots


def count_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, shards: int = 3) -> DataFrame:
    """Exact counts of all phrases of up to ``max_words`` words that occur ``min_count`` times or more in their language.

    ``docs`` has ``text`` and ``lang``. A-Z count as lower case, ``. , ; : ! ?`` and line ends
    cut a text into pieces, and spaces and tabs cut these into words; phrases stay within a piece.
    A null text is empty and a null language ``und``; repeated rows count again; an empty table
    gives no rows. Columns: lang, words, phrase, n. The row with no words and an empty phrase
    counts all words of the language.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "phrases")
    docs.where("text IS NOT NULL").select("text", F.coalesce("lang", F.lit("und")).alias("lang"), F.octet_length("text").alias("bytes"),
                                          (F.monotonically_increasing_id() % shards).alias("shard")) \
        .write.partitionBy("shard").option("compression", "zstd").parquet(f"{folder}/texts")
    texts = spark.read.schema("text string, lang string, bytes int, shard int").parquet(f"{folder}/texts")
    parts = 1 + (texts.agg(F.sum(F.col("bytes").cast("long"))).first()[0] or 0) // GROUP_BYTES

    # For each length but the last: the scan in which a phrase of the slot first reached the threshold.
    reached = np.full((max_words - 1, SLOTS), _NEVER, "uint8")
    tally = spark.createDataFrame([], _TALLY)
    scan, latest = 0, -1
    while scan <= latest + shards:
        shared = spark.sparkContext.broadcast(reached)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in _chunks(batch):
                    rows = list(zip(*_count_chunk(part["text"], part["lang"], shared.value, scan, shards, parts)))
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, ("string", "int32", "int32", "binary"))],
                                                         ["lang", "words", "part", "pack"])

        def add_up(key: tuple, packs: pa.Table) -> pa.Table:
            lang, words, part = (k.as_py() for k in key)
            pack, slots = _add_up(packs["pack"], lang, words, scan, min_count, max_words)
            return pa.table({"lang": [lang], "words": pa.array([words], "int32"), "part": pa.array([part], "int32"),
                             "pack": pa.array([pack], "binary"), "reached": pa.array([slots], pa.list_(pa.int32()))})

        counted = texts.where(F.col("shard") == scan % shards).select("text", "lang").mapInArrow(count, _PACKED)
        counted.unionByName(tally.drop("reached")).groupBy("lang", "words", "part").applyInArrow(add_up, _TALLY) \
            .write.parquet(f"{folder}/tally-{scan}")
        tally = spark.read.schema(_TALLY).parquet(f"{folder}/tally-{scan}")
        slot = tally.select("words", F.explode("reached").alias("slot"))
        for row in slot.groupBy("words", F.bitmap_bucket_number("slot").alias("bucket")) \
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect():
            bits = np.unpackbits(np.frombuffer(row.bits, "uint8"), bitorder="little").astype(bool)
            part = reached[row.words - 1][(row.bucket - 1) * len(bits):row.bucket * len(bits)]
            fresh = bits & (part == _NEVER)
            part[fresh] = scan
            latest = scan if fresh.any() else latest
        shared.unpersist()
        scan += 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, pack in zip(batch["lang"], batch["words"], batch["pack"]):
                phrases, n, _ = _unpack(pack)
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), pa.repeat(words, len(n)), phrases, pa.array(n)],
                                                 ["lang", "words", "phrase", "n"])

    tally.select("lang", "words", "pack").mapInArrow(rows, "lang string, words int, phrase string, n long") \
        .write.parquet(f"{folder}/phrases")
    return spark.read.parquet(f"{folder}/phrases")


def _parts(phrases: DataFrame) -> DataFrame:
    """Every phrase with its cuts into two parts."""
    cuts = phrases.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"),
                                             F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    return cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)")) \
        .withColumn("rest", F.expr("substring_index(phrase, ' ', cut - words)"))


def _longest_holder(phrases: DataFrame) -> DataFrame:
    """For every phrase inside a longer one, the count of the most frequent of these."""
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(words, at, size), " "))))
    return phrases.where("words > 2").select("lang", "n", F.explode(inner).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("n").alias("holder"))


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, shards: int = 3) -> DataFrame:
    """The ``top`` phrases of each language whose parts belong together most.

    A phrase that occurs ``a`` times, cut into parts that occur ``l`` and ``r`` times, scores
    floor(1,000,000 * a * a / (l * r)); its lowest-scoring cut counts. Phrases that lie inside a longer
    one at least half of the time are left out. Ties go to the more frequent phrase, then by the
    phrase's bytes. Columns: lang, rank, phrase, a, l, r, n (words of the language) and score.
    """
    phrases = count_phrases(docs, max_words, min_count, shards)
    totals = phrases.where("words = 0").select("lang", "n")

    def counted(part: str, name: str) -> DataFrame:
        return phrases.where("words > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(name))

    exact = "CAST({0} AS DECIMAL(19, 0)) * CAST({1} AS DECIMAL(19, 0))"
    scored = _parts(phrases).join(counted("first", "l"), ["lang", "first"]).join(counted("rest", "r"), ["lang", "rest"]) \
        .withColumn("score", F.expr(f"(1000000 * ({exact.format('a', 'a')})) DIV ({exact.format('l', 'r')})")) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    kept = scored.join(_longest_holder(phrases), ["lang", "phrase"], "left") \
        .where("holder IS NULL OR 100 * holder < 50 * a").select("lang", "phrase", "a", "weakest.score", "weakest.l", "weakest.r")

    def ranked(*groups: str | Column) -> Column:
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return F.row_number().over(order)

    # The best of each part of a language first, so that no task sorts all phrases of a language.
    best = kept.withColumn("rank", ranked("lang", F.crc32("phrase") % 64)).where(F.col("rank") <= top) \
        .withColumn("rank", ranked("lang").cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
