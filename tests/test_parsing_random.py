"""Typing of random made-up text against a plain-Python statement of the rules."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderflow.functions.parsing import parse_double, parse_int

ALPHABET = "0123456789+-. eEdDfFxabnNaAiItTyY,_"


def want_int(text):
    s = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def want_double(text):
    if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?", text):
        return float(re.sub(r"[dDfF]$", "", text))
    if re.fullmatch(r"(?i)(nan|[+-]?inf|[+-]?infinity)", text):
        return float(text.lower().replace("infinity", "inf"))
    return None


def same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40))
def test_random_text_types_as_the_rules_say(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", parse_int(F.col("s")).alias("i"),
                    parse_double(F.col("s")).alias("d")).collect()
    for r in got:
        assert same(r.i, want_int(r.s)), r
        assert same(r.d, want_double(r.s)), r


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(1999, 2030), st.integers(0, 13), st.integers(0, 32),
                          st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
                          st.sampled_from(["Z", "", "+00:00", ".5Z", "z"]),
                          st.sampled_from(["T", " "])), min_size=1, max_size=30))
def test_random_timestamps_parse_only_when_exact_and_real(spark, parts):
    import datetime as dt
    from orderflow.functions.parsing import parse_timestamp
    texts = [f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{z}"
             for y, mo, d, h, mi, s, z, sep in parts]
    got = (spark.createDataFrame([(t,) for t in texts], "s string")
           .select("s", F.unix_seconds(parse_timestamp(F.col("s"))).alias("u")).collect())
    for r in got:
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z", r.s)
        want = None
        if m:
            try:
                want = int(dt.datetime(*map(int, m.groups()),
                                       tzinfo=dt.timezone.utc).timestamp())
            except ValueError:
                want = None
        assert r.u == want, r
