"""Probability of texts under a byte model trained on the corpus: context-tree weighting.

Every byte is coded as eight binary decisions. For each decision and each context (the
last 0 to ``DEPTH`` bytes) the training texts give counts of zeros and ones, and these a
Krichevsky-Trofimov estimate. The tree weighs, for every context, its own estimate
against those of the longer contexts below it, by how well each codes the training data.

Counts cover all training texts and are shuffled, never broadcast: texts are dealt into
blocks of bounded size, each block lists its distinct words and byte strings once, and
gets back their corpus counts and probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.session import scratch_dir

DEPTH = 4
#: Bytes of text in a block on average, and those whose contexts are computed at a time.
BLOCK_BYTES, SLICE = 16_000_000, 1 << 20
_END = b"\xff"  # never part of UTF-8: ends each text and fills the context of its first bytes


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive x (Stirling's series from x + 6)."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _weigh(own: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Weight of a node's own estimate against its children's, given their log probabilities."""
    return 1 / (1 + np.exp(np.clip(below - own, -700, 700)))


def context_subtree(grams: np.ndarray, counts: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Weigh the contexts that end in one common byte.

    A gram holds the last byte of the context first, then the ones before it, then the
    next byte. Returns, for each gram and each of the eight decisions of its next byte,
    the probability of the decision by contexts of 1 to ``depth`` bytes (not-a-number
    where the byte never came before), and for each of the 255 decision nodes the
    counts of zeros and ones and the log probability of the subtree.
    """
    symbol = grams & 255
    chances, top = np.empty((len(grams), 8)), np.zeros((3, 256))
    for level in range(8):
        bit = symbol >> (7 - level) & 1
        prefix = 1 << level | symbol >> (8 - level)
        below = chance = seen = first = inverse = None
        for d in range(depth, 0, -1):
            _, start, now = np.unique(grams >> 8 * (depth + 1 - d) << 8 | prefix, return_index=True, return_inverse=True)
            ones = np.bincount(now, counts * bit)
            zeros = np.bincount(now, counts * (1 - bit))
            own = kt_log_probability(zeros, ones)
            estimate = (np.where(bit == 1, ones[now], zeros[now]) + 0.5) / (zeros + ones + 1)[now]
            if d == depth:
                weighted, chance = own, estimate
            else:
                children = np.bincount(now[first], below, len(start))
                share = _weigh(own, children)[now]
                chance = np.where(seen, share * estimate + (1 - share) * chance, estimate)
                weighted = np.logaddexp(own, children) - np.log(2)
            below, seen, first = weighted, (zeros + ones)[now] > 0, start
        chances[:, level] = np.where(seen, chance, np.nan)
        top[:, prefix[first]] = zeros, ones, below
    return chances, top


def _joined(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one byte array with end marks, and where each text starts and ends (its end mark included)."""
    parts = [t.encode("utf-8", "surrogatepass") for t in texts.to_pylist()]
    data = np.frombuffer(_END * depth + b"".join(p + _END * depth for p in parts), np.uint8)
    ends = depth + np.cumsum([len(p) + depth for p in parts]) - depth + 1
    return data, ends - 1 - [len(p) for p in parts], ends


def _grams(data: np.ndarray, start: int, stop: int, depth: int) -> np.ndarray:
    """Context and byte for positions start..stop-1."""
    out = np.zeros(stop - start, np.int64)
    for back in range(1, depth + 1):
        out = out << 8 | data[start - back:stop - back]
    return out << 8 | data[start:stop]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the same block as one compressed table for each batch, which halves what the shuffle writes."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        blocks = batch.column("block").to_numpy()
        order = np.argsort(blocks, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1) if len(order) else ():
            part, sink = table.take(rows), pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(part)
            yield pa.RecordBatch.from_arrays([pa.array(blocks[rows[:1]]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                             ["block", "texts"])


def _unpack(packed: pa.Table) -> pa.Table:
    tables = [pa.ipc.open_stream(x.as_buffer()).read_all() for c in packed["texts"].chunks for x in c]
    return pa.concat_tables(tables)


def _slices(table: pa.Table) -> Iterator[pa.Table]:
    """Runs of rows with about ``SLICE`` bytes of text."""
    sizes = np.cumsum(pc.binary_length(table["text"]).to_numpy())
    at = 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE, "right")))
        yield table.slice(at, to - at).combine_chunks()
        at = to


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of the texts, the position in that list for every word, and the words in each text."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    split = split.combine_chunks() if isinstance(split, pa.ChunkedArray) else split
    flat, owner = split.flatten(), np.repeat(np.arange(len(split)), np.diff(split.offsets.to_numpy()))
    real = pc.greater(pc.binary_length(flat), 0)
    coded = flat.filter(real).dictionary_encode()
    owner = owner[real.to_numpy(zero_copy_only=False)]
    return coded.dictionary, coded.indices.to_numpy(), owner


def _word_keys(words: pa.Array) -> np.ndarray:
    from xxhash import xxh64_intdigest
    return np.array([xxh64_intdigest(w) for w in words.to_pylist()], np.uint64).view(np.int64)


END_KEY = -1205034819632174695  # XXH64 of the empty string as a signed long: the end of a text


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return keys, np.bincount(inverse, np.concatenate([p[1] for p in parts]), len(keys)).astype(np.int64)


def _block_features(table: pa.Table, depth: int) -> pa.Table:
    """Distinct words and grams of a block with their counts in its training texts (zero if only held out)."""
    words, grams = [], []
    for part in _slices(table):
        train = part["train"].to_numpy().astype(np.int64)
        texts = part["text"].chunk(0)
        listed, index, owner = _words(texts)
        words.append((_word_keys(listed), np.bincount(index, train[owner], len(listed)).astype(np.int64)))
        words.append((np.array([END_KEY]), train.sum(keepdims=True)))
        data, starts, ends = _joined(texts, depth)
        for trained in (0, 1):  # grams of held-out texts are listed with count zero
            own = np.zeros(len(data) + 1, np.int8)
            own[starts[train == trained]] += 1
            own[ends[train == trained]] -= 1
            own = np.cumsum(own[:-1], dtype=np.int8).view(bool)
            for at in range(depth, len(data), SLICE):
                to = min(at + SLICE, len(data))
                keys, n = np.unique(_grams(data, at, to, depth)[own[at:to]], return_counts=True)
                grams.append((keys, n * trained))
        if len(grams) > 16:
            words, grams = [_summed(words)], [_summed(grams)]
    out = []
    for is_gram, (keys, n) in ((False, _summed(words)), (True, _summed(grams))):
        out.append(pa.table({"block": np.full(len(keys), table["block"][0].as_py(), np.int32),
                             "gram": np.full(len(keys), is_gram), "key": keys, "n": n}))
    return pa.concat_tables(out)


class _Lookup:
    """Values by key for many keys at a time; keys that collide in the table are searched."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.shift = np.uint64(64 - 21)
        self.slots = np.zeros(1 << 21, np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(keys)]
        wrong = np.flatnonzero(self.keys[at] != keys)
        at[wrong] = np.searchsorted(self.keys, keys[wrong])
        return self.values[at]


def _score_block(texts: pa.Table, features: pa.Table, total: int, distinct: int, depth: int) -> pa.Table:
    """Sum both models over each text of a block."""
    is_gram = features["gram"].to_numpy()
    key, value = features["key"].to_numpy(), features["value"].to_numpy()
    words, grams = _Lookup(key[~is_gram], value[~is_gram]), _Lookup(key[is_gram], value[is_gram])
    norm = np.log10(total + 0.5 * (distinct + 1))
    out = []
    for part in _slices(texts):
        column = part["text"].chunk(0)
        listed, index, owner = _words(column)
        count = np.append(words(_word_keys(listed)), words(np.array([END_KEY])))
        rows = np.arange(part.num_rows)
        index, owner = np.append(index, np.full(len(rows), len(listed))), np.append(owner, rows)
        n = np.bincount(owner, minlength=len(rows))
        data, starts, ends = _joined(column, depth)
        logs = np.zeros(len(data) + 1)
        for at in range(depth, len(data), SLICE):
            to = min(at + SLICE, len(data))
            found = grams(_grams(data, at, to, depth))
            logs[at:to] = found
        out.append(pa.table({
            "doc_id": part["doc_id"], "train": part["train"], "n_tokens": n,
            "n_known": np.bincount(owner, (count > 0)[index], len(rows)).astype(np.int64),
            "base": np.bincount(owner, np.log10(count + 0.5)[index], len(rows)) - n * norm,
            "score": np.add.reduceat(logs, np.column_stack([starts, ends]).ravel())[::2]}))
    return pa.concat_tables(out)


def _written(df: DataFrame) -> DataFrame:
    """The rows as a Parquet table in the shared folder, a fraction of the size of a checkpoint."""
    path = scratch_dir(df.sparkSession, "likelihood")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_likelihood(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
                    depth: int = DEPTH) -> DataFrame:
    """Log10 probability of every whole text, learnt from the rows where ``train`` holds.

    Letters A-Z are lower-cased first. Returns ``doc_id``, ``train``, ``n_tokens`` (words
    and one end), ``n_known`` (those that occur in training), ``train_tokens``,
    ``base_score`` (the smoothed word frequencies' log10 probability) and ``score`` (the
    context tree's, end of text included; divided by the bytes it is the code length).
    A null text counts as empty. Rows are never joined by id, so repeated and null ids
    keep their own scores. Without training rows every byte is equally likely.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(train, F.lit(False)).alias("train"),
                        F.translate(F.coalesce(F.col(text_col), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                    "abcdefghijklmnopqrstuvwxyz").alias("text"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(docs.sparkSession.sparkContext.defaultParallelism, size // BLOCK_BYTES + 1)
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))

    packed = texts.mapInArrow(_pack, "block int, texts binary")

    def features(table: pa.Table) -> pa.Table:
        return _block_features(_unpack(table), depth)

    # Corpus counts next to each block's own list: one shuffle by key. A key counts once, in its first block.
    key = Window.partitionBy("gram", "key")
    listed = _written(packed.groupBy("block").applyInArrow(features, "block int, gram boolean, key long, n long")
                      .select("block", "gram", "key", F.sum("n").over(key).alias("n"),
                              (F.col("block") == F.min("block").over(key)).alias("first")))
    total, distinct = listed.where("first and not gram") \
        .agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()

    def weigh(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        chances, top = context_subtree(keys, table["n"].to_numpy().astype(float), depth)
        return pa.table({"key": np.append(keys, -1), "chances": pa.array(
            [*(c.tobytes() for c in chances.astype(np.float32)), top.tobytes()], pa.binary())})

    grams = _written(listed.where("first and gram").select("key", "n", F.shiftright("key", 8 * depth).alias("last"))
                     .groupBy("last").applyInArrow(weigh, "key long, chances binary"))
    # At most 256 rows of 255 nodes: one for each byte that ends a context.
    tops = [np.frombuffer(r.chances).reshape(3, 256) for r in grams.where("key = -1").collect()]
    zeros, ones, below = np.sum(tops, axis=0) if tops else np.zeros((3, 256))
    share = _weigh(kt_log_probability(zeros, ones), below)
    estimate = (ones + 0.5) / (zeros + ones + 1)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Weigh in the empty context and multiply the eight decisions."""
        for batch in batches:
            keys = batch.column(0).to_numpy()
            chances = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(-1, 8).astype(float)
            result = np.zeros(len(keys))
            for level in range(8):
                node = 1 << level | (keys & 255) >> (8 - level)
                own = np.where(keys >> (7 - level) & 1, estimate[node], 1 - estimate[node])
                deep = chances[:, level]
                result += np.log10(np.where(np.isnan(deep), own, share[node] * own + (1 - share[node]) * deep))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(result)], ["key", "value"])

    values = grams.where("key >= 0").mapInArrow(finish, "key long, value double")
    known = listed.where("not gram").select("block", "gram", "key", F.col("n").cast("double").alias("value")) \
        .unionByName(listed.where("gram").select("block", "gram", "key").join(values.hint("merge"), "key"))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        return _score_block(_unpack(left), right, total, distinct, depth)

    return packed.groupBy("block").cogroup(known.groupBy("block")) \
        .applyInArrow(score, "doc_id long, train boolean, n_tokens long, n_known long, base double, score double") \
        .select("doc_id", "train", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                F.col("base").alias("base_score"), "score")
