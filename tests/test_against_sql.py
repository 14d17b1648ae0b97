"""Every query with reference SQL, compared with DuckDB over the same tables."""

import pytest

from reelstats.plans import ( estimates
                             )
from tests.oracle import rows_of_duck, rows_of_spark, duck


def test_latency_summary_to_the_hundredth(spark, odd):
    got = sorted(rows_of_spark(estimates.run_latency_summary(spark, odd)))
    want = sorted(rows_of_duck(duck(odd), estimates.LATENCY_SUMMARY_SQL))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:4] == b[:4]
        assert abs(a[4] - b[4]) <= 0.0100001 and abs(a[5] - b[5]) <= 0.0100001
