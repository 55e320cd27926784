"""Top-k over distinct keys against sorting everything."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from crowdsense.operators.topk import top_rows


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=50), min_size=0, max_size=60), st.integers(1, 12))
def test_smallest_distinct_with_copies(spark, values, n):
    rows = [(v,) for v in values] + [(v,) for v in values[: len(values) // 2]]  # copies
    random.Random(0).shuffle(rows)
    df = spark.createDataFrame(rows, "seq bigint").repartition(4)
    got = sorted({r.seq for r in top_rows(df, ["seq"], n).collect()})
    assert got == sorted(set(values))[:n]


def test_largest_pairs(spark):
    rows = [(t, s) for t in range(5) for s in range(4)] * 2 + [(None, 9)]
    df = spark.createDataFrame(rows, "t bigint, s bigint").repartition(3)
    got = sorted({(r.t, r.s) for r in top_rows(df, ["t", "s"], 6, descending=True).collect()}, reverse=True)
    assert got == [(4, 3), (4, 2), (4, 1), (4, 0), (3, 3), (3, 2)]
