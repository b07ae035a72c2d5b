"""Align the tokens that two tokenizers cut the same text into.

Both token sequences cover the same bytes. The places where tokens of both end are
found by divide and conquer: in each stretch of text, look up the first shared end
from the middle on, then go on in both halves. Stretches without a shared end are the
groups: the smallest runs of tokens that stand for the same bytes.

One tokenizer is a byte-level one of the ``tokenizers`` library, the other a
``sentencepiece`` model that starts every text with a space. Neither joins a word to
the space after it, so a text is encoded in stretches that start at such a space, and
stretches seen before are not encoded again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: A space, the word after it, and what follows up to the next space after a word.
_STRETCH = re.compile(r" \s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?|\s+\Z")
#: Remembered stretches of a Python worker at most; then it starts afresh.
REMEMBERED = 200_000
#: Characters of text aligned at once inside a task; a longer text is aligned alone.
CHUNK_CHARS = 400_000
_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,n:int>>"


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All values that two rising arrays share, in order; both end with the same value."""
    low, high = np.zeros(min(len(a), 1), "int64"), np.full(min(len(a), 1), len(a))  # stretches of ``a`` still to search
    found = []
    while len(low):
        middle = (low + high) // 2
        at, open_ = middle.copy(), np.arange(len(low))
        while len(open_):  # step from one array's end to the other's next until they meet or leave the stretch
            end = a[at[open_]]
            other = b[np.searchsorted(b, end)]
            missed = other != end
            open_ = open_[missed]
            at[open_] = np.searchsorted(a, other[missed])
            open_ = open_[at[open_] < high[open_]]
        hit = at < high
        found.append(a[at[hit]])
        # Left and right halves side by side, so that the next look-ups run in order.
        low, high = np.stack([low, np.where(hit, at + 1, high)], 1).ravel(), np.stack([middle, high], 1).ravel()
        some = low < high
        low, high = low[some], high[some]
    return np.sort(np.concatenate([a[:0], *found]))


class _Vocabulary:
    """Token ids of remembered stretches, one after the other, with the bytes and the decimal id of every token."""

    def __init__(self, token_bytes: list[bytes], encode):
        self.encode = encode
        self.bytes = token_bytes
        self.n_bytes = np.array([len(t) for t in token_bytes])
        # Every id in decimal, followed by what comes after it: more of the group, its other side, or the next group.
        self.text = pa.array([f"{i}{mark}" for i in range(len(token_bytes)) for mark in ",|;"])
        self.clear()

    def clear(self) -> None:
        self.ids, self.starts = np.empty(0, "int64"), np.zeros(1, "int64")

    def learn(self, stretches: list[str]) -> list[bytes]:
        """Encode new stretches; the bytes that the tokens of each stand for."""
        encoded = self.encode(stretches)
        self.ids = np.concatenate([self.ids, *map(np.asarray, encoded)]).astype("int64")
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(e) for e in encoded], dtype="int64")])
        return [b"".join(map(self.bytes.__getitem__, e)) for e in encoded]

    def tokens(self, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a sequence of remembered stretches, and how many each has."""
        sizes = self.starts[stretches + 1] - self.starts[stretches]
        shift = np.repeat(self.starts[stretches] - np.cumsum(sizes) + sizes, sizes)
        return self.ids[shift + np.arange(len(shift))], sizes


def _byte_level(tokenizer_json: str) -> _Vocabulary:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Byte-level vocabularies write each byte as a printable character: itself, or the next free one from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    as_byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    tokens = [bytes(as_byte.get(c, 0) for c in tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]
    return _Vocabulary(tokens, lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def _pieces(piece_model: bytes) -> _Vocabulary:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=piece_model)
    tokens = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return _Vocabulary(tokens, lambda texts: model.encode([t[1:] for t in texts], num_threads=1))


class _Aligner:
    """Aligns many texts at once."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.a, self.b = _byte_level(tokenizer_json), _pieces(piece_model)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.faithful = np.empty(0, bool)
        self.a.clear()
        self.b.clear()

    def stretches(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The remembered stretches of all texts, and how many each text has."""
        if len(self.known) > REMEMBERED:
            self.clear()
        cut = [_STRETCH.findall(" " + t) if t else [] for t in texts]
        new = list(dict.fromkeys(s for c in cut for s in c if s not in self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            same = [a == b == s.encode() for a, b, s in zip(self.a.learn(new), self.b.learn(new), new)]
            self.faithful = np.concatenate([self.faithful, same])
        return np.fromiter((self.known[s] for c in cut for s in c), "int64"), np.array([len(c) for c in cut], "int64")

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        n = len(texts)
        stretch, sizes = self.stretches(texts)
        text_of = np.repeat(np.arange(n), sizes)
        spoilt = np.bincount(text_of[~self.faithful[stretch]], minlength=n) > 0
        stretch, text_of = stretch[~spoilt[text_of]], text_of[~spoilt[text_of]]
        (a, a_sizes), (b, b_sizes) = self.a.tokens(stretch), self.b.tokens(stretch)
        a_text, b_text = np.repeat(text_of, a_sizes), np.repeat(text_of, b_sizes)
        a_end, b_end = np.cumsum(self.a.n_bytes[a]), np.cumsum(self.b.n_bytes[b])
        cuts = shared_ends(a_end, b_end)
        a_group, b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)

        # The groups in writing: each group's A tokens, then its B tokens.
        group_text = np.empty(len(cuts), "int64")
        group_text[a_group] = a_text
        a_place = np.arange(len(a)) + np.searchsorted(b_group, a_group)
        b_place = np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")
        written = np.empty(len(a) + len(b), "int64")
        written[a_place] = 3 * a + np.append(a_group[1:] != a_group[:-1], True)[:len(a)]
        written[b_place] = 3 * b + 2 * np.append(b_group[1:] != b_group[:-1], True)[:len(b)]
        vocabulary = self.a if len(self.a.bytes) >= len(self.b.bytes) else self.b
        marks = vocabulary.text.take(pa.array(written))
        n_a, n_b = np.bincount(a_text, minlength=n), np.bincount(b_text, minlength=n)
        bounds = np.frombuffer(marks.buffers()[1], "int32", len(marks) + 1)[np.append(0, np.cumsum(n_a + n_b))] \
            if len(marks) else np.zeros(n + 1, "int32")
        data = marks.buffers()[2].to_pybytes() if len(marks) else b""
        groups = [data[start:max(start, stop - 1)].decode("ascii") for start, stop in zip(bounds[:-1], bounds[1:])]

        # An A token overlaps the B tokens from the first that ends after its start to the first that reaches its end.
        first = np.searchsorted(b_end, a_end - self.a.n_bytes[a], "right")
        n_links = np.searchsorted(b_end, a_end) - first + 1
        link_a = np.repeat(np.arange(len(a)), n_links)
        link_b = np.arange(len(link_a)) + np.repeat(first - np.cumsum(n_links) + n_links, n_links)
        wide = len(self.b.bytes)
        pair, times = np.unique((a_text[link_a] * len(self.a.bytes) + a[link_a]) * wide + b[link_b], return_counts=True)
        pair_text = pair // (wide * len(self.a.bytes))
        links = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(pair_text, np.arange(n + 1)).astype("int32")),
            pa.StructArray.from_arrays([pa.array((pair // wide % len(self.a.bytes)).astype("int32")),
                                        pa.array((pair % wide).astype("int32")), pa.array(times.astype("int32"))], ["a", "b", "n"]))
        return pa.RecordBatch.from_arrays(
            [pa.array(n_a), pa.array(n_b), pa.array(np.bincount(group_text, minlength=n)),
             pa.array(np.bincount(a_text[link_a], minlength=n)), pa.array(groups, "string"), links],
            ["n_a", "n_b", "n_groups", "n_links", "groups", "links"])


@lru_cache(1)
def _aligner(tokenizer_json: str, piece_model: bytes) -> _Aligner:
    """One aligner for all tasks of a Python worker."""
    return _Aligner(tokenizer_json, piece_model)


def align_texts(docs: DataFrame, byte_tokenizer: str, piece_model: str, text_col: str = "text") -> DataFrame:
    """Align the tokens of every whole text.

    Returns the struct ``row`` with all other columns of ``docs``, the numbers of tokens, groups and links,
    ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of each group's tokens, in order) and ``links`` (pairs of token ids that
    share bytes, with how often). Special strings in a text are plain text. A text that is null, empty or not
    reproduced byte by byte by both tokenizers has no tokens; repeated rows stay; an empty table gives no rows.
    Both tokenizer files are read here and sent to the tasks.
    """
    tokenizer_json, model = Path(byte_tokenizer).read_text("utf-8"), Path(piece_model).read_bytes()
    rest = [f for f in docs.schema if f.name != text_col]
    schema = StructType([StructField("row", StructType(rest)), *StructType.fromDDL(_ALIGNED)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_json, model)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype="int64")
            start = 0
            while start < batch.num_rows:
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK_CHARS, "right")))
                aligned = aligner.align(batch["text"].slice(start, stop - start).to_pylist())
                yield pa.RecordBatch.from_arrays([batch["row"].slice(start, stop - start), *aligned.columns],
                                                 ["row", *aligned.schema.names])
                start = stop

    return docs.select(F.struct(*[F.col(f"`{f.name}`") for f in rest]).alias("row"), F.col(text_col).alias("text")) \
        .mapInArrow(run, schema)


def link_support(aligned: DataFrame) -> DataFrame:
    """How many texts hold each pair of token ids linked (``support``), and whether it is the A token's most frequent."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("support"))
    return counts.withColumn("best", F.col("support") == F.max("support").over(Window.partitionBy("a")))


def supported_links(aligned: DataFrame, support: DataFrame, key: str) -> DataFrame:
    """For each value of ``key``, which tells the rows apart: links that are the best of their A token, and the sum of all supports."""
    links = aligned.select(key, F.explode("links").alias("link")).select(key, "link.*")
    return links.join(support, ["a", "b"]).groupBy(key) \
        .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
             F.sum(F.col("n") * F.col("support")).alias("count_sum"))
