"""Generated rating sets: results equal plain-Python answers for any data and partitioning.

The generated rows are random, made up for the tests.
"""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from reelstats.plans import analytics, lookups, reports
from tests.fixtures import rating_docs

BASE = dt.datetime(2024, 1, 1)
row = st.tuples(
    st.integers(1, 4),
    st.one_of(st.none(), st.integers(1, 5)),
    st.one_of(st.none(), st.sampled_from([0.5, 1.0, 3.5, 4.0, 5.0, 3.7])),
    st.one_of(st.none(), st.integers(0, 3 * 24 * 60).map(lambda m: BASE + dt.timedelta(minutes=m))),
    st.integers(0, 5 * 24 * 60).map(lambda m: BASE + dt.timedelta(minutes=m)),
)
tables = st.lists(row, min_size=0, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows, parts):
    return rating_docs(spark, rows).repartition(parts)


@SETTINGS
@given(rows=tables, parts=st.integers(1, 5))
def test_movie_stats(spark, rows, parts):
    got = {r.movie_id: (r.n, r.avg_rating) for r in analytics.movie_rating_stats(frame(spark, rows, parts)).collect()}
    want = defaultdict(list)
    for _, m, rating, _, _ in rows:
        if m is not None:
            want[m].append(rating)
    expect = {m: (len(v), (sum(x for x in v if x is not None) / len([x for x in v if x is not None]))
                  if any(x is not None for x in v) else None) for m, v in want.items()}
    assert got.keys() == expect.keys()
    for m in got:
        assert got[m][0] == expect[m][0]
        assert (got[m][1] is None) == (expect[m][1] is None)
        if got[m][1] is not None:
            assert abs(got[m][1] - expect[m][1]) < 1e-9
    assert sum(n for n, _ in got.values()) == sum(1 for r in rows if r[1] is not None)


@SETTINGS
@given(rows=tables, parts=st.integers(1, 5))
def test_sessions(spark, rows, parts):
    got = sorted((r.user_id, r.session_start, r.session_end, r.n, r.movies)
                 for r in reports.user_sessions(frame(spark, rows, parts)).collect())
    by_user = defaultdict(list)
    for u, m, _, ts, _ in rows:
        if ts is not None:
            by_user[u].append((ts, m))
    expect = []
    for u, items in by_user.items():
        items.sort(key=lambda x: x[0])
        start = 0
        for i in range(1, len(items) + 1):
            if i == len(items) or items[i][0] - items[i - 1][0] >= dt.timedelta(minutes=30):
                chunk = items[start:i]
                expect.append((u, chunk[0][0], chunk[-1][0], len(chunk), len({m for _, m in chunk if m is not None})))
                start = i
    assert got == sorted(expect)


@SETTINGS
@given(rows=tables, parts=st.integers(1, 5))
def test_current_ratings_and_dedup(spark, rows, parts):
    df = frame(spark, rows, parts)
    got = {(r.user_id, r.movie_id): (r.rating, r.times_rated) for r in lookups.current_ratings(df).collect()}
    groups = defaultdict(list)
    for u, m, rating, ts, loaded in rows:
        if m is not None and ts is not None:
            groups[(u, m)].append((ts, loaded, -1e300 if rating is None else rating, rating))
    assert got == {k: (max(v)[3], len(v)) for k, v in groups.items()}
    copies = {tuple(r[:5]): r.copies for r in lookups.dedup_ratings(df).collect()}
    counts = defaultdict(int)
    for r in rows:
        counts[r] += 1
    assert copies == dict(counts)


@SETTINGS
@given(rows=tables, parts=st.integers(1, 5))
def test_rolling_votes(spark, rows, parts):
    got = {(r.movie_id, r.day): (r.n_day, r.n_7d) for r in reports.rolling_7day_movie_votes(frame(spark, rows, parts)).collect()}
    per_day = defaultdict(int)
    for _, m, _, ts, _ in rows:
        if m is not None and ts is not None:
            per_day[(m, ts.date())] += 1
    want = {(m, d): (n, sum(per_day.get((m, d - dt.timedelta(days=i)), 0) for i in range(7)))
            for (m, d), n in per_day.items()}
    assert got == want
