"""Find credentials in texts by name, by fixed prefix, by shape, and by a learned grammar.

Three plain rules propose spans: a value assigned to a secret's name, an access key
id, and a long hexadecimal run. The values of the first two are labelled credentials.
From them a probabilistic automaton is inferred for each kind: the strings, written as
character classes, form a prefix tree, and states whose outgoing frequencies agree
(Hoeffding bound) are merged. Every other token of 12 or more characters is then scored
by how likely its format is under each automaton. One without digits may also be a long
word: it counts only if it is likelier as a credential than as an ordinary token, by a
model of each character after the two before it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled credentials added to a grammar at a time; all that it still rejects follow in further passes.
EXAMPLES_PER_PASS = 20_000
#: A kind of credential needs this many examples before a grammar is inferred for it.
MIN_EXAMPLES = 20
#: Kinds in the order in which spans with the same start are listed; the last is the learned one.
KINDS = ("assign", "access", "hex", "learned")
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
_MEMBERS = {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}
_CLASSES = {ord(c): new for new, old in _MEMBERS.items() for c in old}
#: Number of each byte among the characters of tokens; 0 stands for all that separate tokens.
_NUMBERS = np.zeros(256, np.int32)
_NUMBERS[np.frombuffer("".join([*_MEMBERS.values(), "+/_.=-"]).encode(), np.uint8)] = range(1, 69)
_END = ""


class Grammar:
    """A probabilistic automaton over character classes; ``floor`` is the lowest score of its examples."""

    def __init__(self, strings: Iterable[str] = (), alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [{}]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        strings = list(strings)
        self.add(strings)
        self.floor = min(map(self.score, strings), default=0.0)

    def add(self, strings: Iterable[str]) -> None:
        """Make the automaton accept these strings, too; it accepts all that it did before."""
        known = len(self.next)
        for s in strings:
            s, state = s.translate(_CLASSES), 0
            for c in [*s, _END]:
                self.seen[state][c] = self.seen[state].get(c, 0) + 1
                if c != _END:
                    if c not in self.next[state]:
                        self.next[state][c] = len(self.next)
                        self.next.append({})
                        self.seen.append({})
                    state = self.next[state][c]
        self._merge_states(known)

    def _merge_states(self, known: int) -> None:
        """Keep the known states and each that differs from every kept one; merge others into the first that agrees."""
        kept = dict.fromkeys(range(known))
        fringe = [(k, c) for k in kept for c in sorted(self.next[k]) if self.next[k][c] not in kept]
        while fringe:
            parent, c = fringe.pop(0)
            state = self.next[parent][c]
            if state in kept:
                continue
            match = next((k for k in kept if self._agree(k, state)), None)
            if match is None:
                kept[state] = None
                fringe += [(state, x) for x in sorted(self.next[state])]
            else:
                self.next[parent][c] = match
                self._fold(match, state)
                fringe = [(k, x) for k in kept for x in sorted(self.next[k]) if self.next[k][x] not in kept]
        number = {k: n for n, k in enumerate(kept)}
        self.next = [{c: number[x] for c, x in self.next[k].items()} for k in kept]
        self.seen = [self.seen[k] for k in kept]

    def _agree(self, a: int, b: int) -> bool:
        """Whether the two states, and those reached from both, have compatible frequencies."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = sum(self.seen[a].values()), sum(self.seen[b].values())
            limit = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.seen[a].get(c, 0) / n - self.seen[b].get(c, 0) / m) > limit
                   for c in {*self.seen[a], *self.seen[b]}):
                return False
            todo += [(self.next[a][c], self.next[b][c]) for c in self.next[b] if c in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the tree below ``state`` to the automaton at ``into``."""
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            for c, n in self.seen[state].items():
                self.seen[into][c] = self.seen[into].get(c, 0) + n
            for c, target in self.next[state].items():
                if c in self.next[into]:
                    todo.append((self.next[into][c], target))
                else:
                    self.next[into][c] = target

    def steps(self, token: str) -> list[tuple[int, str]]:
        """The states that the token passes, each with the class that follows; empty if the grammar rejects it."""
        state, steps = 0, []
        for c in [*token.translate(_CLASSES), _END]:
            if c not in self.seen[state]:
                return []
            steps.append((state, c))
            state = self.next[state].get(c, 0)
        return steps

    def score(self, token: str) -> float:
        """Log2 likelihood of the token's format for each character; minus infinity if the grammar rejects it."""
        steps = self.steps(token)
        return sum(math.log2(self.seen[k][c] / sum(self.seen[k].values())) for k, c in steps) / len(steps) if steps else -math.inf

    def expected(self, token: str) -> float:
        """Log2 of how often the examples let expect this very token; characters of one class are equally likely."""
        examples = sum(seen.get(_END, 0) for seen in self.seen)
        return math.log2(examples or 1) + self.score(token) * (len(token) + 1) \
            - sum(math.log2(len(_MEMBERS.get(c, c))) for c in token.translate(_CLASSES))


class OrdinaryTokens:
    """How likely each character of a token is after the two before it, from counts of such triples."""

    def __init__(self, triples: np.ndarray | None = None):
        three = np.zeros((69, 69, 69)) if triples is None else triples.reshape(69, 69, 69)
        self.levels = [(counts, counts.sum(-1)) for counts in (three.sum((0, 1)), three.sum(0), three)]

    def expected(self, token: str) -> float:
        """Log2 of how often this very token is to be expected among the others; it was counted once itself."""
        triples, share = _triples(token), 1 / 69
        for k, (counts, totals) in enumerate(self.levels):  # rare contexts lean on the shorter one
            after = triples[2 - k:]
            share = (np.maximum(counts[after] - 1, 0) + 8 * share) / (np.maximum(totals[after[:-1]] - 1, 0) + 8)
        return math.log2(max(self.levels[0][0][0], 1)) + float(np.log2(share).sum())


def _triples(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The characters of all tokens and their ends, each after the two before it in the same token."""
    numbers = _NUMBERS[np.frombuffer(f"  {text} ".encode("ascii", "replace"), np.uint8)]
    before, last, now = numbers[:-2], numbers[1:-1], numbers[2:]
    inside = (last > 0) | (now > 0)
    return np.where(last > 0, before, 0)[inside], last[inside], now[inside]


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind number, end) of the three plain rules, end exclusive, in code points."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def _learned_score(token: str, grammars: list[Grammar], ordinary: OrdinaryTokens) -> float:
    """The token's best score under the grammars that take it for a credential, or minus infinity."""
    best = -math.inf
    for grammar in grammars:
        score = grammar.score(token)
        if score > best and score >= grammar.floor and (
                grammar.expected(token) > ordinary.expected(token)):
            best = score
    return best


def find_spans(text: str | None, grammars: list[Grammar],
               ordinary: OrdinaryTokens = OrdinaryTokens()) -> list[tuple[str, int, int, float]]:
    """All spans of a whole text as (kind, start, end, score), by start; learned ones overlap no other."""
    text = text or ""
    spans = rule_spans(text)
    found = [(s, k, e, 1.0) for s, k, e in spans]
    for m in _TOKEN.finditer(text) if grammars else ():
        start, end = m.span()
        token = m[0].rstrip(".")
        if len(token) >= 12 and not any(s < end and start < e for s, _, e in spans):
            score = _learned_score(token, grammars, ordinary)
            if score > -math.inf:
                found.append((start, 3, start + len(token), 2.0 ** score))
    return [(KINDS[k], s, e, score) for s, k, e, score in sorted(found)]


def _labelled(text: Column) -> Column:
    """The credentials that a name or a prefix gives away, as an array of (kind number, value)."""
    def found(kind: int, pattern: re.Pattern, group: int) -> Column:
        flags = "(?i)" if pattern.flags & re.IGNORECASE else ""
        values = F.regexp_extract_all(text, F.lit(flags + pattern.pattern), F.lit(group))
        return F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))
    return F.filter(F.concat(found(0, _ASSIGN, 2), found(1, _ACCESS, 0)), lambda x: F.length(x.value) >= 12)


def _learn(values: DataFrame, per_pass: int) -> Grammar:
    """Infer a grammar that accepts every row of ``value``, with the frequencies and the lowest score of all rows."""
    def scores(grammar: Grammar) -> Column:
        return F.pandas_udf(lambda v: v.map(grammar.score).astype(float), "double")("value")

    def steps(v: pd.Series) -> pd.Series:
        return v.map(lambda x: [f"{state} {c}" for state, c in grammar.steps(x)])

    grammar, size = Grammar(), per_pass
    while size == per_pass:
        rejected = values.where(scores(grammar) == -math.inf).orderBy(F.xxhash64("value"), "value").limit(per_pass).collect()
        grammar.add(r.value for r in rejected)
        size = len(rejected)
    passed = values.select(F.explode(F.pandas_udf(steps, "array<string>")("value")).alias("step")).groupBy("step").count()
    for step, n in passed.collect():
        state, _, c = step.partition(" ")
        grammar.seen[int(state)][c] = n
    grammar.floor = values.agg(F.min(scores(grammar))).first()[0]
    return grammar


def learn_grammars(docs: DataFrame, text_col: str = "text", per_pass: int = EXAMPLES_PER_PASS) -> list[Grammar]:
    """Infer a grammar from the assigned values of all documents and one from all their access key ids.

    At most ``per_pass`` values are collected at a time: first any, then those that the grammar still rejects.
    """
    text = F.col(text_col)
    values = docs.where(text.contains("=") | text.contains(":") | text.contains("AKIA")) \
        .select(F.explode(_labelled(text)).alias("x")).select("x.*").distinct().persist()
    try:
        sizes = sorted(values.groupBy("kind").count().collect())
        return [_learn(values.where(F.col("kind") == kind), per_pass) for kind, n in sizes if n >= MIN_EXAMPLES]
    finally:
        values.unpersist()


def learn_ordinary(docs: DataFrame, text_col: str = "text") -> OrdinaryTokens:
    """Count the triples of characters in the distinct tokens of all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(69 ** 3, np.int64)
        for batch in batches:
            before, last, now = _triples(" ".join(batch["token"]))
            np.add.at(counts, (before * 69 + last) * 69 + now, 1)
        seen = counts.nonzero()[0]
        yield pd.DataFrame({"triple": seen, "n": counts[seen]})

    tokens = F.explode(F.regexp_extract_all(text_col, F.lit("[A-Za-z0-9+/_.=-]+"), F.lit(0)))
    rows = docs.select(tokens.alias("token")).select(F.rtrim("token", F.lit(".")).alias("token")).distinct() \
        .mapInPandas(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(69 ** 3)
    counts[rows["triple"].to_numpy()] = rows["n"].to_numpy()
    return OrdinaryTokens(counts)


def learn(docs: DataFrame, text_col: str = "text") -> tuple[list[Grammar], OrdinaryTokens]:
    """The grammars of credentials, and the ordinary tokens to compare with if there are any grammars."""
    grammars = learn_grammars(docs, text_col)
    return grammars, learn_ordinary(docs, text_col) if grammars else OrdinaryTokens()


def secret_spans(grammars: list[Grammar], ordinary: OrdinaryTokens, text_col: str = "text") -> Column:
    """The spans of every text as an array of (kind, start, end, score); null counts as empty."""
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t, grammars, ordinary)]
                          for t in texts])
    return F.pandas_udf(run, SPANS)(F.col(text_col))


def redact(text: str | None, spans: list[tuple[str, int, int, float]], mark: str = "[SECRET]") -> str | None:
    """Replace every span, overlapping ones once, by ``mark``."""
    if not spans:
        return text
    parts, at = [], 0
    for _, start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with all credentials in their texts replaced; all rows and columns stay."""
    learned = learn(docs, text_col)
    clean = F.pandas_udf(lambda texts: pd.Series([redact(t, find_spans(t, *learned)) for t in texts], dtype=object), "string")
    return docs.withColumn(text_col, clean(text_col))
