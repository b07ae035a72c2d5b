"""Plain-Python versions of the queries, written from their definitions, for cross-checks.

Everything here runs on pandas frames read with pyarrow, one row at a time,
with the standard library's ``json`` and ``html`` modules and the ``regex``
package, so it shares no code or engine with the Spark implementation.
"""

from __future__ import annotations

import html
import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pandas as pd
import pyarrow.parquet as pq
import regex

TOKEN_RE = regex.compile(r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*")
TERM_RE = regex.compile(r"[\p{L}\p{M}\p{N}_]+")
TAG_RE = re.compile(r"<[^>]+>", re.S)
URL_RE = re.compile(r"https?://[!$-_a-z]+")
INSTANT_RE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$")


def load(tables_dir: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pandas()


class _Dup(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def strict_loads(text: str, raw_numbers: bool = False):
    kwargs = {"object_pairs_hook": _no_dups, "parse_constant": _reject_constant}
    if raw_numbers:
        kwargs.update(parse_int=lambda s: ("num", s), parse_float=lambda s: ("num", s))
    return json.loads(text, **kwargs)


def payload_class(value) -> str:
    if value is None:
        return "empty"
    try:
        text = bytes(value).decode("utf-8")
        parsed = strict_loads(text)
    except (UnicodeDecodeError, ValueError, RecursionError):
        return "malformed"
    return "object" if isinstance(parsed, dict) else "non_object"


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_instant(text):
    if text is None:
        return None
    if INSTANT_RE.match(text):
        t = text.replace("Z", "+00:00")
        m = re.match(r"^(.*T\d{2}:\d{2}(?::\d{2})?)(\.\d+)?([+-]\d{2}:\d{2})$", t)
        base, frac, off = m.group(1), m.group(2) or "", m.group(3)
        frac = (frac[1:] + "000000")[:6] if frac else "000000"
        if base.count(":") == 1:
            base += ":00"
        try:
            dt = datetime.fromisoformat(f"{base}.{frac}{off}")
        except ValueError:
            return None
        return pd.Timestamp(dt.astimezone(timezone.utc).replace(tzinfo=None))
    if re.fullmatch(r"\d{1,15}", text):
        return pd.Timestamp(int(text), unit="ms")
    return None


def post_fields(value):
    obj = strict_loads(bytes(value).decode("utf-8"))
    raw = strict_loads(bytes(value).decode("utf-8"), raw_numbers=True)
    rid = raw.get("id")
    if isinstance(rid, tuple):
        id_text = rid[1]
    else:
        id_text = _as_text(obj.get("id"))
    id_num = None
    if id_text is not None and re.fullmatch(r"[0-9]+", id_text) and int(id_text) < 2 ** 63:
        id_num = int(id_text)
    created = raw.get("created_at")
    created_text = created[1] if isinstance(created, tuple) else _as_text(obj.get("created_at"))
    return {"id": id_text, "id_num": id_num, "created_at": parse_instant(created_text),
            "content": _as_text(obj.get("content"))}


def distinct_records(records: pd.DataFrame) -> pd.DataFrame:
    return records.drop_duplicates(["source", "kafka_partition", "kafka_offset"])


def parse_posts(records: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for r in distinct_records(records).itertuples(index=False):
        if payload_class(r.value) != "object":
            continue
        f = post_fields(r.value)
        rows.append({"source": r.source, "kafka_partition": r.kafka_partition, "kafka_offset": r.kafka_offset,
                     "ingested_at": r.ingested_at, **f})
    return pd.DataFrame(rows)


def latest_posts(posts: pd.DataFrame) -> pd.DataFrame:
    p = posts[posts["id"].notna()]
    p = p.sort_values(["ingested_at", "kafka_offset", "kafka_partition"], ascending=False)
    return p.drop_duplicates(["source", "id"], keep="first")


def clean_html(text):
    if text is None:
        return None
    return html.unescape(TAG_RE.sub("", text))


def simple_lower(text: str) -> str:
    out = []
    for ch in text:
        low = ch.lower()
        out.append(low if len(low) == 1 else ("i" if ch == "İ" else ch))
    return "".join(out)


def tokenize(text):
    if text is None:
        return None
    return TOKEN_RE.findall(simple_lower(text))


def word_terms(text):
    return [t for t in TERM_RE.findall(simple_lower(text)) if len(t) >= 2]


def tokens_table(tables_dir: str) -> pd.DataFrame:
    latest = latest_posts(parse_posts(load(tables_dir, "feed_records")))
    latest = latest.assign(clean=[clean_html(c) for c in latest["content"]])
    return latest.assign(tokens=[tokenize(c) for c in latest["clean"]])


def term_doc_counts(tokens: pd.DataFrame) -> dict:
    c = Counter()
    for toks in tokens["tokens"]:
        if toks:
            c.update(set(toks))
    return dict(c)


def model(tables_dir: str):
    terms = load(tables_dir, "model_terms")
    weights = defaultdict(dict)
    for r in terms.itertuples(index=False):
        weights[r.topic_id][r.term] = max(weights[r.topic_id].get(r.term, 0.0), r.weight)
    topics = sorted(load(tables_dir, "model_topics")["topic_id"].tolist())
    keywords = {}
    for t, w in weights.items():
        keywords[t] = [k for k, _ in sorted(w.items(), key=lambda kv: (-kv[1], kv[0]))[:10]]
    return topics, weights, keywords


def assign(tokens, topics, weights):
    """(topic_id, similarity, status) by cosine over the model vocabulary."""
    if tokens is None:
        return None, None, "no_content"
    vocab = set().union(*[set(w) for w in weights.values()])
    counts = Counter(t for t in tokens if t in vocab)
    if not counts:
        return -1, None, "ok"
    pnorm = math.sqrt(sum(n * n for n in counts.values()))
    best = None
    for t in topics:
        w = weights.get(t, {})
        tnorm = math.sqrt(sum(x * x for x in w.values()))
        if tnorm == 0:
            continue
        sim = round(sum(n * w.get(term, 0.0) for term, n in counts.items()) / (pnorm * tnorm), 6)
        if best is None or sim > best[1]:
            best = (t, sim)
    return best[0], best[1], "ok"


def clean_corpus_text(text: str) -> str:
    return URL_RE.sub("", text).strip()
