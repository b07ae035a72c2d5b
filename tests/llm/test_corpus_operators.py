"""Operators over whole corpora against brute force, on small made-up rows with odd ones among them."""

import random
from collections import Counter

import numpy as np

import corpus_pipeline
from feedscope.llm import decontamination, mixing, topk

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(0, 0.2, (400, 16))
    x[50:60] = x[0]  # ties
    rows = [(k, [float(v) for v in r]) for k, r in enumerate(x)]
    odd = [(900, None), (901, [None] * 16), (902, [float("nan")] * 16), (903, [float("inf")] * 16), (904, []), (905, [5.0])]
    vectors = topk.quantised(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    got = topk.search(topk.build_index(vectors, 64), vectors.where("vec_id % 50 = 0"), 5, shard_rows=150, lane_rows=3).collect()
    ids = np.array([*range(400), 904, 905])
    whole = np.vstack([np.floor(x * 256), np.zeros(16), [1280] + [0] * 15]).astype(int)
    expected = set()
    for q in range(0, 400, 50):
        score = whole @ whole[q]
        best = [k for k in np.lexsort((ids, -score)) if ids[k] != q][:5]
        expected |= {(q, r + 1, int(ids[k]), int(score[k])) for r, k in enumerate(best)}
    assert {tuple(r) for r in got} == expected
    assert topk.search(topk.build_index(vectors.limit(0)), vectors.limit(0)).count() == 0


def test_benchmark_items_are_found_and_clean_documents_stay(spark):
    rng = random.Random(3)
    items = [sentence(rng, 30) for _ in range(8)] + ["three word item"]
    swapped = items[2].split()
    swapped[15:16] = ["other"]
    texts = [f"{sentence(rng, 40)} {items[0].upper()}! {sentence(rng, 20)}", f"{items[1]}, {items[1]} {items[3]}", sentence(rng, 300),
             " ".join(swapped), " ".join(items[4].split()[:12]), "a three word item here", items[5], None, "", sentence(rng, 9000) + " " + items[6]]
    rows = [(k, t, "en", "s", 1) for k, t in enumerate(texts)] + [(6, items[5], "en", "s", 1), (None, items[5], "en", "s", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (50, None), (51, " ... ")], "item_id long, text string")
    hits = {(r.doc_id, r.item_id) for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    assert hits == {(0, 0), (1, 1), (1, 3), (5, 8), (6, 5), (None, 5), (9, 6)}
    kept = decontamination.decontaminate(docs, benchmark)
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["2", "3", "4", "7", "8"]
    assert decontamination.benchmark_hits(docs, benchmark.limit(0)).count() == 0
    assert decontamination.benchmark_hits(docs.limit(0), benchmark).count() == 0


def test_permutation_is_one_to_one_and_invertible():
    for n in (1, 2, 3, 64, 1000, 4097):
        order = mixing.permuted(np.arange(n), n, seed=5)
        assert sorted(order) == list(range(n))
        assert (mixing.permuted(order, n, seed=5, inverse=True) == np.arange(n)).all()


def slow_targets(sizes):
    """Targets by repeated sharing of the excess."""
    weights = [k % 3 + 1 for k in range(len(sizes))]
    full, target = set(), [0.0] * len(sizes)
    while True:
        rest = sum(sizes) - sum(3 * sizes[k] for k in full)
        share = sum(weights[k] for k in range(len(sizes)) if k not in full)
        target = [3 * s if k in full else rest * weights[k] / share for k, s in enumerate(sizes)]
        over = {k for k, s in enumerate(sizes) if k not in full and target[k] > 3 * s}
        if not over:
            return target
        full |= over


def test_benchmark_search_equals_search_of_all_windows(spark):
    """Few different words, repeated and turned-around parts: every window is compared with every item."""
    rng = random.Random(11)

    def shingles(words):
        return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1)))

    items = [sentence(rng, n).split() for n in (200, 60, 60, 24)] + [["la", "li", "lu"] * 14, ["na"] * 30 + sentence(rng, 20).split()]
    texts = []
    for k in range(60):
        item = items[k % len(items)]
        cut = rng.randrange(1, len(item))
        parts = [sentence(rng, rng.randrange(30)).split(), item[cut:], rng.choice(([], item[cut:cut + 9])), item[:cut],
                 rng.choice(([], sentence(rng, 5).split(), item[:12]))]
        words = sum(parts, [])
        if k % 3 == 0:
            words[len(words) // 2] = "other"
        texts.append(words)
    expected = set()
    for d, words in enumerate(texts):
        for i, item in enumerate(items):
            whole = shingles(item)
            for at in range(len(words)):
                window = shingles(words[at:at + len(item)])
                if (window & whole).total() >= 0.8 * (window | whole).total():
                    expected.add((d, i))
    docs = spark.createDataFrame([(k, " ".join(t), "en", "s", 1) for k, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    hits = {(r.doc_id, r.item_id) for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    assert hits == expected and {d for d, i in hits if i == 0} >= {0, 6, 12}


def test_mix_does_not_depend_on_splits_or_column_names(spark):
    rng = random.Random(5)
    rows = [(k, sentence(rng, rng.randrange(60)), "abc"[k % 5 % 3], k, "own") for k in range(300)] + [(7, "one two three", "a", 1, "own")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int, first_word string")
    plans = [Counter((r.doc_id, r.size, r.taken) for r in mixing.taken_words(*mixing.mix_sources(d, block_words=64)).collect())
             for d in (docs.coalesce(1), docs.repartition(16))]
    assert plans[0] == plans[1]
    texts = mixing.mixed_texts(docs)
    assert texts.columns == [*docs.columns, "_shard", "slot"]
    assert {r.first_word for r in texts.collect()} == {"own"} and texts.where("shard != doc_id and doc_id != 7").isEmpty()


def test_mix_meets_targets(spark):
    rng = random.Random(8)
    sources = ["a", "b", "c", "é", None]
    rows = [(k, " \n".join(["w"] * rng.choice([0, 1, 5, 70, 400])), "en", rng.choice(["a"] * 6 + sources), 1) for k in range(150)]
    rows += [(None, "x y z", "en", "b", 1), (3, None, "en", "zero", 1), (3, "tiny text", "en", "tiny", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    plan, pieces = mixing.mix_sources(docs, block_words=64, shard_blocks=16)
    got = mixing.taken_words(plan, pieces).toPandas()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert len(got) == len(rows) and (got.taken <= 3 * got["size"]).all()
    assert np.allclose(by.target, slow_targets(by["size"].tolist())) and (abs(by.taken - by.target) <= 1).all()
    again = mixing.taken_words(*mixing.mix_sources(docs, block_words=64, shard_blocks=16)).toPandas()
    assert sorted(zip(got.row, got.taken)) == sorted(zip(again.row, again.taken))
    odd = docs.union(spark.createDataFrame([(None, "other words here", "en", "b", 1), *rows[:20]], DOCS))  # repeated ids and rows
    texts = mixing.mixed_texts(odd)
    expected = mixing.mix_sources(odd)[1].agg({"n_words": "sum"}).first()[0]
    assert sum(len(r.text.split()) for r in texts.collect()) == expected
    assert mixing.mixed_texts(docs.limit(0)).count() == 0


def test_pipeline_drops_and_cleans(spark, tmp_path):
    rng = random.Random(6)
    item = sentence(rng, 25)
    good = [sentence(rng, 60).capitalize() + "." for _ in range(40)]
    rows = [(k, t, "en", f"s{k % 3}", len(t)) for k, t in enumerate(good)]
    rows += [(100, good[0], "en", "s1", 1), (101, good[1].upper().replace(" ", "!! "), "en", "s1", 1),
             (102, f"{good[2]} {item}", "en", "s2", 1), (103, sentence(rng, 50) + " password=0123456789abcdef01", "en", "s2", 1)]
    rows += [(200 + k, sentence(rng, 50).upper().replace(" ", "!! "), "en", "s0", 1) for k in range(15)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 40), 0) for k in [*range(30), *range(200, 215)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(40), 103} and kept[103].endswith("[SECRET]")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= set(kept)
