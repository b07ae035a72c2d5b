"""Token alignment against comparing every pair of tokens, on made-up texts with odd ones among them."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedscope.llm import alignment


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def slow_alignment(text, byte_tokenizer, piece_model):
    """Token ids, groups and links of one text, found by trying all pairs of tokens."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    as_byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    a = [(i, bytes(as_byte[c] for c in byte_tokenizer.id_to_token(i)))
         for i in byte_tokenizer.encode(" " + text, add_special_tokens=False).ids] if text else []
    b = [(i, bytes([int(p[3:-1], 16)]) if piece_model.is_byte(i) else p.replace("▁", " ").encode())
         for i in (piece_model.encode(text) if text else []) for p in [piece_model.id_to_piece(i)]]
    whole = (" " + (text or "")).encode()
    if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
        return 0, 0, "", Counter()

    def placed(tokens):
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        return [(i, end - len(t), end) for (i, t), end in zip(tokens, ends)]

    a, b = placed(a), placed(b)
    groups, start = [], 0
    for end in sorted({t[2] for t in a} & {t[2] for t in b}):
        groups.append("|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in (a, b)))
        start = end
    links = Counter((i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f))
    return len(a), len(b), ";".join(groups), links


def test_alignment_equals_trying_all_pairs(spark, vocabularies):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_tokenizer, piece_model = Tokenizer.from_file(vocabularies[0]), SentencePieceProcessor(model_file=vocabularies[1])
    byte_tokenizer.encode_special_tokens = True
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "a", "b", "é", "the", "\x1c", "\x85", ".", "'s", "1", "日", "​", "́", "　"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(400)]
    texts += [None, "", " ", "x▁y", "<|endoftext|> <s> hi</s>", "<0x41>", "ﬁ ﬁ", "it's 'll  've", "same text", "same text", "ab " * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "line long, text string").withColumn("links", F.lit("clashing name"))
    aligned = alignment.align_texts(docs, *vocabularies).select("row.line", "row.links", "n_a", "n_b", "n_groups", "n_links", "groups",
                                                                 F.col("links").alias("pairs")).collect()
    slow = {line: slow_alignment(text, byte_tokenizer, piece_model) for line, text in enumerate(texts)}
    assert len(aligned) == len(texts)
    for row in aligned:
        n_a, n_b, groups, links = slow[row.line]
        assert (row.n_a, row.n_b, row.groups, {(p.a, p.b): p.n for p in row.pairs}) == (n_a, n_b, groups, dict(links)), texts[row.line]
        assert (row.n_groups, row.n_links) == (groups.count("|"), sum(links.values()))

    documents = Counter(pair for _, _, _, links in slow.values() for pair in links)
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    lines = alignment.align_texts(docs, *vocabularies).select("row.line", "links")
    scores = alignment.supported_links(lines, alignment.link_support(lines), "line").collect()
    assert {r.line: (r.n_best, r.count_sum) for r in scores} == {
        line: (sum(n for pair, n in links.items() if documents[pair] == highest[pair[0]]), sum(n * documents[pair] for pair, n in links.items()))
        for line, (*_, links) in slow.items() if links}


def test_shared_ends():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.append(np.flatnonzero(rng.random(60) < share), 60) for share in rng.random(2))
        assert alignment.shared_ends(a, b).tolist() == sorted({*a.tolist()} & {*b.tolist()})


def test_no_texts(spark, vocabularies):
    docs = spark.createDataFrame([], "line long, text string")
    assert alignment.align_texts(docs, *vocabularies).count() == 0
