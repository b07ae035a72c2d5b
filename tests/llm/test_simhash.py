"""SimHash fingerprints and groups against brute force on small made-up rows."""

import random

import numpy as np
import xxhash

from feedscope.llm import simhash


def slow_fingerprint(text, k=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, radius):
    """Smallest index reachable, by repeated comparison of all pairs."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


def flipped(value, bits):
    for b in bits:
        value ^= 1 << b
    return value


def test_fingerprint_matches_definition():
    rng = random.Random(1)
    texts = ["", None, " \t\n", "One", "a b c", "A b C d", "x" * 5000, "é É ÀB ab\x0bc d e f g"]
    texts += [" ".join(rng.choice(["Alpha", "beta", "zeta9", "ß"]) for _ in range(n)) for n in (5, 50, 900)]
    for text in texts:
        assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_links_connect_exactly_the_pairs_within_the_radius():
    rng = random.Random(7)
    for radius in (1, 3, 4, 6, 9):
        centres = [rng.getrandbits(64) for _ in range(6)]
        prints = list({flipped(c, rng.sample(range(64), rng.randint(0, radius + 2))) for c in centres for _ in range(40)})
        low, high = simhash.link_buckets(np.array(prints, np.uint64), np.zeros(len(prints), np.int64), radius)
        group = {p: p for p in prints}

        def root(p):
            while group[p] != p:
                p = group[p]
            return p
        for a, b in zip(low.tolist(), high.tolist()):
            group[root(a)] = root(b)
        expected = slow_groups(prints, radius)
        assert len({root(p) for p in prints}) == len(set(expected))
        assert all((root(p) == root(q)) == (expected[i] == expected[j])
                   for i, p in enumerate(prints) for j, q in enumerate(prints))


def test_crowded_buckets_lose_no_link(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    prints = list({flipped(centre, rng.sample(range(64), rng.randint(0, 5))) for _ in range(150)})
    prints += [rng.getrandbits(64) for _ in range(50)]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    links = simhash.linked_fingerprints(table, 4, bucket_rows=16)
    roots = {r.node: r.root for r in simhash.component_roots(links).collect()}
    expected = slow_groups(prints, 4)
    for i, p in enumerate(signed):
        for j, q in enumerate(signed):
            assert (roots.get(p, p) == roots.get(q, q)) == (expected[i] == expected[j])


def test_documents_with_odd_rows(spark):
    rows = [(5, "The quick brown fox jumps over it", "s"), (2, "the QUICK brown  fox jumps over it", None), (9, None, "s"),
            (7, "", "s"), (7, "", "s"), (None, "another text of some words here", "s"), (11, "y " * 30000, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 2), (2, 2), (9, 7), (7, 7), (7, 7), (None, None), (11, 11)], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    fox, text, more = "the quick brown fox jumps over it", "another text of some words here", "nothing like the rest of them at all"
    rows = [(5, fox.upper(), "s"), (2, fox, None), (2, fox, None), (None, fox, "s"),  # repeated row, copy without an id
            (5, text, "s"), (None, more, "s"), (None, more, "s"), (9, None, "s"), (8, "", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string")
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(2, fox), (5, text), (None, more), (8, "")], key=str)
    assert simhash.keep_one(docs.limit(0)).count() == 0
