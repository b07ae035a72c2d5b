"""Generated inputs: JVM expressions agree with the plain-Python definitions on every string."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from feedscope.functions import text as T
from feedscope.operators import records as R

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(max_size=8),
    lambda children: st.lists(children, max_size=3) | st.dictionaries(st.text(max_size=4), children, max_size=3),
    max_leaves=6)


@st.composite
def payloads(draw):
    """Valid JSON, then often broken: cut, extended, re-quoted or padded (made up for the test)."""
    text = json.dumps(draw(json_values))
    how = draw(st.sampled_from(["keep", "cut", "tail", "quote", "pad", "dup", "junk"]))
    if how == "cut" and len(text) > 1:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif how == "tail":
        text = text + draw(st.sampled_from(["}", "]", ",1", ' {"a":1}', " x", "\n", ", \"k\": 1}"]))
    elif how == "quote":
        text = text.replace('"', "'")
    elif how == "pad":
        text = draw(st.sampled_from([" ", "\t", "\n", "\r\n", ""])) + text + draw(st.sampled_from([" ", "\n", ""]))
    elif how == "dup" and text.startswith("{") and text != "{}":
        text = '{"id":1,"id":2,' + text[1:]
    elif how == "junk":
        text = draw(st.text(alphabet='{}[]",:0123456789 aentrulsf\\', max_size=12))
    return text


@SETTINGS
@given(st.lists(payloads(), min_size=50, max_size=150))
def test_payload_classes_match(spark, texts):
    df = spark.createDataFrame([("s", 0, i, None, bytearray(t.encode())) for i, t in enumerate(texts)],
                               "source string, kafka_partition int, kafka_offset long, ingested_at timestamp, value binary")
    got = {r.kafka_offset: r.payload_class for r in R.classify_payloads(df).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute.payload_class(t.encode()), t


words = st.text(alphabet=st.sampled_from(list("aZé日本ßİΣς'’._-#@ 1\t") + ["́", "️", "😀", "Ǆ", "ẞ"]), max_size=30)


@SETTINGS
@given(st.lists(words, min_size=50, max_size=150))
def test_tokens_match(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(T.tokenize(F.col("c"))).collect()]
    assert got == [brute.tokenize(t) for t in texts]


markup = st.lists(st.sampled_from(["&", "amp;", "lt;", "gt;", "copy", "copysr;", ";", "#39;", "#x2F;", "#x41;",
                                   "nbsp;", "quot;", "<", ">", "p", "a", " ", "AT&T", "&#", "9"]),
                  max_size=12).map("".join)


@SETTINGS
@given(st.lists(markup, min_size=50, max_size=150))
def test_cleaning_matches(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(T.clean_html(F.col("c"))).collect()]
    assert got == [brute.clean_html(t) for t in texts]
