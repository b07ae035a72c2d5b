"""Phrase mining against plain counting, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from feedscope.llm import phrases

DOCS = "text string, lang string, shard int, phrase string"


def plain_collocations(rows, min_count, top, max_words=3):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, count in counts.items():
        candidates = {p: n for p, n in count.items() if len(p) > 1 and n >= min_count}
        scored = []
        for p, a in candidates.items():
            holders = [n for q, n in candidates.items() if len(q) > len(p)
                       and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * n >= 50 * a for n in holders):
                continue
            score, cut = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        result += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("shards", [1, 3])
def test_collocations_equal_plain_counting(spark, shards):
    rng = random.Random(3)
    words = ["New", "york", "city", "the", "of", "a\x1cb", "été", "x-y", "É", "İs"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", " "]
    rows = [("".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 30))), rng.choice(["en", "fr", None]))
            for _ in range(300)]
    rows += [(None, "en"), ("", None), (" .,. ", "de"), ("new york " * 20_000, "en")] + [("Same text here again", "en")] * 12
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS)
    found = phrases.collocations(docs, min_count=5, top=40, shards=shards)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 5, 40)


def test_full_slots_do_not_change_the_counts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SLOTS", 32_768)
    rows = [(f"w{i % 97} w{i % 89} w{i % 83} end", "en") for i in range(2_000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS)
    found = phrases.collocations(docs, max_words=3, min_count=10, top=50)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 10, 50)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0
