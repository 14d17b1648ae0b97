"""User profiles from prepared files, checked against a plain-Python count."""

import re
from collections import Counter, defaultdict

import pandas as pd

from reelstats.plans import prepare

INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DEC = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def as_int(x):
    return int(x.strip()) if isinstance(x, str) and INT.match(x) else None


def expected_genres(data_dir):
    movies = pd.read_parquet(f"{data_dir}/movie_rows.parquet")
    catalog = {}
    for row in movies.itertuples():
        mid = as_int(row.movie_id)
        if mid is None:
            continue
        tokens = (row.genres or "").split("|")
        catalog[mid] = [g for g in tokens if g and g != "(no genres listed)"]
    counts, first = defaultdict(Counter), defaultdict(dict)
    raters = set()
    for row in pd.read_parquet(f"{data_dir}/rating_rows.parquet").itertuples():
        uid, mid = as_int(row.user_id), as_int(row.movie_id)
        if uid is None or mid is None or not (isinstance(row.rating, str) and DEC.match(row.rating)):
            continue
        raters.add(uid)
        for pos, g in enumerate(catalog.get(mid, [])):
            counts[uid][g] += 1
            key = (mid, pos)
            if g not in first[uid] or key < first[uid][g]:
                first[uid][g] = key
    return {u: [g for g, _ in sorted(counts[u].items(), key=lambda kv: (-kv[1], first[u][kv[0]]))[:2]]
            for u in raters}


def test_derive_users_preferences_match_a_plain_count(spark, odd):
    got = {r.user_id: list(r.preferences.genres) for r in prepare.run_derive_users(spark, odd).collect()}
    assert got == expected_genres(odd)
