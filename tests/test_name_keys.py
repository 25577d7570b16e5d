"""Name keys agree with plain string operations on generated names with odd white space."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from arealens.functions import canonical_name, clean_postcode, simple_name_key
from arealens.functions.text import WHITESPACE

pieces = st.sampled_from(["a", "B", "Hill", " ", "  ", "\t", "\xa0", " ", " (NSW)", " (nsw)", " (Vic.)", "-", "'"])
names = st.lists(pieces, max_size=8).map("".join)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def expected_canonical(s: str) -> str:
    return s.strip().lower().replace(" (nsw)", "").replace("  ", " ")


@SLOW
@given(st.lists(names, min_size=1, max_size=20))
def test_name_keys_match_string_semantics(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x string")
    rows = df.select(canonical_name("x").alias("c"), simple_name_key("x").alias("k")).collect()
    for v, r in zip(values + [None], rows):
        if v is None:
            assert r["c"] is None and r["k"] == ""
        else:
            assert r["c"] == expected_canonical(v)
            assert r["k"] == v.strip().lower()


def test_whitespace_set_is_pythons():
    import sys

    every = {chr(i) for i in range(sys.maxunicode + 1) if chr(i).isspace()}
    assert set(WHITESPACE) == every


@SLOW
@given(st.lists(st.one_of(st.none(), st.from_regex(r"[0-9]{3,4}(\.0|\.00|\.5)?", fullmatch=True)), max_size=15))
def test_postcode_drops_one_trailing_zero_decimal(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(clean_postcode("x")).collect()]
    assert got == [None if v is None else (v[:-2] if v.endswith(".0") else v) for v in values]
