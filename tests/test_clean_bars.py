"""clean_bars against a brute-force pick of the newest fetch, on generated feeds."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketframe.operators import bars

FEED_SCHEMA = (
    "ticker string, bar_date date, open double, high double, low double, close double, adjusted_close double, "
    "volume bigint, dividend_amount double, split_coefficient double, bucket int, batch_id bigint, "
    "fetched_at timestamp_ntz"
)

# Made-up fetches: few tickers, dates and fetch times, so keys repeat and
# fetch times tie across batches; closes include NULL and NaN.
fetch = st.tuples(
    st.sampled_from(["AAA", "BBB", "CCC.A"]),
    st.integers(0, 4),
    st.integers(0, 3),
    st.integers(1, 6),
    st.one_of(st.none(), st.just(float("nan")), st.floats(0, 500, allow_nan=False)),
)


def _rows(fetches):
    rows, seen = [], set()
    for ticker, day, hour, batch, close in fetches:
        # Rows equal in (ticker, date, batch) are copies of one another.
        key = (ticker, day, batch)
        if key in seen:
            rows.append(next(r for r in rows if (r[0], (r[1] - dt.date(2026, 1, 5)).days, r[11]) == key))
            continue
        seen.add(key)
        rows.append((ticker, dt.date(2026, 1, 5) + dt.timedelta(days=day), close, close, close, close, close,
                     100, 0.0, 1.0, 3, batch, dt.datetime(2026, 2, 1, hour)))
    return rows


def _newest(rows):
    best = {}
    for r in rows:
        key = (r[0], r[1])
        if key not in best or (r[12], r[11]) > (best[key][12], best[key][11]):
            best[key] = r
    return best


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return False
    return a == b


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(fetch, min_size=1, max_size=60), st.integers(1, 5))
def test_clean_bars_keeps_the_newest_fetch(spark, fetches, parts):
    rows = _rows(fetches)
    feed = spark.createDataFrame(rows, FEED_SCHEMA).repartition(parts)
    got = {(r["ticker"], r["bar_date"]): r for r in bars.clean_bars(feed).collect()}
    want = _newest(rows)
    assert set(got) == set(want)
    for key, r in want.items():
        close = None if r[5] is not None and math.isnan(r[5]) else r[5]
        assert _same(got[key]["close"], close), (key, got[key], r)
        assert got[key]["batch_id"] == r[11] and got[key]["fetched_at"] == r[12]
