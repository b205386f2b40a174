"""Range joins against brute force over small generated rows, bounds included."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from anchorage.operators.temporal import (TimeWindow, interval_endpoints, nearest_value, range_join,
                                          surrounding_values, valid_at_join)

BASE = datetime(2131, 3, 1)


def _data(spark, seed=7):
    rnd = random.Random(seed)
    anchors, events = [], []
    for a in range(40):
        key = rnd.randrange(6)
        t = BASE + timedelta(hours=rnd.randrange(0, 24 * 20), minutes=rnd.choice([0, 0, 17]))
        anchors.append((a, key, t))
        # events exactly on the usual bounds, plus noise
        for off in (-4, -24, 0, 28 * 24):
            events.append((len(events), key, t + timedelta(hours=off)))
    for _ in range(400):
        events.append((len(events), rnd.randrange(6) if rnd.random() > 0.05 else None,
                       BASE + timedelta(minutes=rnd.randrange(0, 60 * 24 * 50)) if rnd.random() > 0.05 else None))
    a_df = spark.createDataFrame(anchors, "anchor_id long, key long, t timestamp_ntz")
    e_df = spark.createDataFrame(events, "event_id long, key long, et timestamp_ntz")
    return anchors, events, a_df, e_df


def _brute(anchors, events, window: TimeWindow):
    out = Counter()
    for aid, akey, t in anchors:
        for eid, ekey, et in events:
            if ekey is None or et is None or ekey != akey:
                continue
            if window.lower is not None:
                lo = t + window.lower
                if not (et >= lo if window.lower_closed else et > lo):
                    continue
            if window.upper is not None:
                hi = t + window.upper
                if not (et <= hi if window.upper_closed else et < hi):
                    continue
            out[(aid, eid)] += 1
    return out


WINDOWS = [TimeWindow.lookback(timedelta(hours=4)), TimeWindow.lookback(timedelta(hours=24)),
           TimeWindow.history(), TimeWindow.history(-timedelta(hours=4)),
           TimeWindow.horizon(timedelta(days=28)), TimeWindow.followup(),
           TimeWindow(timedelta(hours=-6), timedelta(hours=5), False, True)]


@pytest.mark.parametrize("window", WINDOWS)
def test_range_join_matches_brute_force(spark, window):
    anchors, events, a_df, e_df = _data(spark)
    pairs = range_join(a_df, e_df, ["key"], "et", window, "t")
    got = Counter((r["anchor_id"], r["event_id"]) for r in pairs.collect())
    assert got == _brute(anchors, events, window)


def test_narrow_buckets_and_salts_change_nothing(spark):
    anchors, events, a_df, e_df = _data(spark, seed=11)
    window = TimeWindow.lookback(timedelta(hours=24))
    expected = _brute(anchors, events, window)
    for width in (1, 3, 24, 48):
        pairs = range_join(a_df, e_df, ["key"], "et", window, "t", bucket_hours=width)
        assert Counter((r["anchor_id"], r["event_id"]) for r in pairs.collect()) == expected
    hist = TimeWindow.history()
    for salts in (1, 3, 16):
        pairs = range_join(a_df, e_df, ["key"], "et", hist, "t", salts=salts)
        assert Counter((r["anchor_id"], r["event_id"]) for r in pairs.collect()) == _brute(anchors, events, hist)


def test_valid_at_join_short_and_long_intervals(spark):
    rnd = random.Random(3)
    anchors = [(a, rnd.randrange(4), BASE + timedelta(hours=rnd.randrange(0, 24 * 30))) for a in range(30)]
    intervals = []
    for i in range(300):
        s = BASE + timedelta(hours=rnd.randrange(-24 * 10, 24 * 30))
        length = rnd.choice([timedelta(hours=4), timedelta(days=2), timedelta(days=40), timedelta(days=90_000), timedelta(0),
                             -timedelta(hours=3)])
        e = s + length if rnd.random() > 0.05 else None
        intervals.append((i, rnd.randrange(4), s, e))
    # intervals ending exactly at an anchor (included) and starting exactly at it (excluded)
    intervals += [(1000, anchors[0][1], anchors[0][2] - timedelta(hours=4), anchors[0][2]),
                  (1001, anchors[0][1], anchors[0][2], anchors[0][2] + timedelta(hours=4))]
    a_df = spark.createDataFrame(anchors, "anchor_id long, key long, t timestamp_ntz")
    i_df = spark.createDataFrame(intervals, "iv_id long, key long, s timestamp_ntz, e timestamp_ntz")
    got = Counter((r["anchor_id"], r["iv_id"]) for r in valid_at_join(a_df, i_df, ["key"], "s", "e", "t").collect())
    expected = Counter((a, i) for a, ak, t in anchors for i, ik, s, e in intervals
                       if ik == ak and e is not None and s < t <= e)
    assert got == expected
    assert (0, 1000) in got and (0, 1001) not in got


def test_endpoint_rows_skip_null_ends(spark):
    df = spark.createDataFrame([(1, BASE, BASE + timedelta(hours=1)), (2, BASE, None)],
                               "id long, s timestamp_ntz, e timestamp_ntz")
    rows = Counter(r["id"] for r in interval_endpoints(df, "s", "e").collect())
    assert rows == {1: 2, 2: 1}


def test_nearest_value_ties_and_nulls(spark):
    t = BASE + timedelta(days=5)
    anchors = spark.createDataFrame([(1, 10, t), (2, 20, t), (3, 30, t)], "stay long, subject long, t timestamp_ntz")
    rows = [(10, t - timedelta(hours=2), 170.0), (10, t + timedelta(hours=2), 160.0),  # tie: earlier wins
            (10, None, 150.0),
            (20, t + timedelta(hours=1), None), (20, t + timedelta(hours=1), 180.0),  # tie: value wins, null last
            (30, None, 155.0)]                                                       # only a null time
    events = spark.createDataFrame(rows, "subject long, ct timestamp_ntz, h double")
    got = {r["stay"]: r["height"] for r in
           nearest_value(anchors, events, ["subject"], "ct", "h", "t", ["stay"], "height").collect()}
    assert got == {1: 170.0, 2: 180.0, 3: 155.0}


def test_surrounding_values_equal_brute_force(spark):
    rnd = random.Random(8)
    anchors = [(rnd.randrange(5), BASE + timedelta(hours=rnd.randrange(0, 24 * 40))) for _ in range(60)]
    # One key has its readings on few days, so that most anchors must look far.
    events = [(k, BASE + timedelta(hours=rnd.randrange(0, 24 * (40 if k else 2))), rnd.choice([None, 1.0, 2.0, 3.0]))
              for k in (rnd.randrange(4) for _ in range(400))]
    events += [(k, t, 0.5) for k, t in anchors[:5]] + [(None, BASE, 1.0), (1, None, 1.0)]
    got = surrounding_values(spark.createDataFrame([*anchors, (None, BASE)], "k long, t timestamp_ntz"),
                             spark.createDataFrame(events, "key long, et timestamp_ntz, h double"), {"k": "key"}, "et", "h", "t").collect()

    def side(key, times, pick):
        if not times:
            return None
        t = pick(times)
        return t, min((h for k, et, h in events if k == key and et == t and h is not None), default=None)

    expected = set()
    for k, t in anchors:
        times = [et for key, et, _ in events if key == k and et is not None]
        expected.add((k, t, side(k, [x for x in times if x <= t], max), side(k, [x for x in times if x >= t], min)))
    assert {(r["k"], r["t"], r["previous"] and tuple(r["previous"]), r["next"] and tuple(r["next"])) for r in got} == expected


def test_spread_rank_equals_window_rank_with_a_hot_key(spark):
    from anchorage.operators.rank import event_rank, spread_rank
    rnd = random.Random(5)
    rows = []
    for i in range(2000):
        k = 1 if rnd.random() < 0.4 else (None if rnd.random() < 0.02 else rnd.randrange(30))
        t = None if rnd.random() < 0.02 else BASE + timedelta(hours=rnd.randrange(300))
        rows.append((i, k, t))
    df = spark.createDataFrame(rows, "id long, k long, t timestamp_ntz")
    expected = Counter(tuple(r) for r in event_rank(df, ["k"], "t", "r").collect())
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            assert Counter(tuple(r) for r in spread_rank(df, ["k"], "t", "r").collect()) == expected
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
