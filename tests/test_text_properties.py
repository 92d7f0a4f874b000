"""Generated strings: the Spark expressions agree with Python's own string handling."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from reviewlens.functions.text import split_tags, strip_ws
from reviewlens.plans.dialog import DEFAULT_SLOTS, directive_parts, with_slots

SPACES = [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x85", "\xa0", " ", " ", "　"]
PIECES = st.sampled_from(SPACES + ["::", ",", ":", "a", "Thai", "é", "🌮", "{restaurant}", "x y"])
TEXTS = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=40)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _column(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")


@SETTINGS
@given(values=TEXTS)
def test_strip_matches_python(spark, values):
    got = _column(spark, values).select("i", strip_ws("s").alias("t")).collect()
    assert {r["i"]: r["t"] for r in got} == {i: v.strip() for i, v in enumerate(values)}


@SETTINGS
@given(values=TEXTS)
def test_directives_match_python_split(spark, values):
    directive, arguments = directive_parts(F.col("s"))
    got = _column(spark, values).select("i", directive.alias("d"), arguments.alias("a")).collect()
    want = {}
    for i, v in enumerate(values):
        parts = v.split("::")
        want[i] = (parts[0].strip(), parts[1].strip()) if len(parts) >= 2 else ("", "")
    assert {r["i"]: (r["d"], r["a"]) for r in got} == want


@SETTINGS
@given(values=TEXTS)
def test_slots_match_python_split(spark, values):
    df = _column(spark, values).withColumnRenamed("s", "arguments")
    got = {r["i"]: (r["category"], r["review"], r["city"], r["malformed"]) for r in with_slots(df).collect()}
    want = {}
    for i, v in enumerate(values):
        parts = v.split(",")
        if len(parts) == 1:
            want[i] = (*DEFAULT_SLOTS, False)
        elif len(parts) == 2:
            want[i] = (parts[0].strip(), parts[1].strip(), None, True)
        else:
            want[i] = (parts[0].strip(), parts[1].strip(), parts[2].strip(), False)
    assert got == want


@SETTINGS
@given(values=TEXTS)
def test_tags_match_python(spark, values):
    got = _column(spark, values).select("i", split_tags("s").alias("t")).collect()
    want = {i: [t.strip() for t in v.split(",") if t.strip()] for i, v in enumerate(values)}
    assert {r["i"]: r["t"] for r in got} == want
