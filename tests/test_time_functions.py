from datetime import datetime, timedelta


from anchorage.functions.time import bucket_id, rounded_elapsed, shift_time

T0 = datetime(2131, 5, 1, 12, 0, 0)


def _one(spark, expr, **cols):
    df = spark.createDataFrame([tuple(cols.values())], ", ".join(f"{k} timestamp_ntz" for k in cols))
    return df.select(expr.alias("v")).first()["v"]


def test_rounding_halves_away_from_zero(spark):
    half = timedelta(microseconds=4_320_000)  # half of 0.0001 day
    cases = [(half, 0.0001), (-half, -0.0001), (half - timedelta(microseconds=1), 0.0),
             (-(half - timedelta(microseconds=1)), 0.0), (timedelta(days=1, hours=8), 1.3333),
             (timedelta(days=-2, hours=-12), -2.5), (timedelta(0), 0.0)]
    for delta, expected in cases:
        got = _one(spark, rounded_elapsed("a", "b", "day"), a=T0, b=T0 + delta)
        assert got == expected, (delta, got)


def test_rounding_in_hours_and_nulls(spark):
    assert _one(spark, rounded_elapsed("a", "b", "hour"), a=T0, b=T0 + timedelta(minutes=90)) == 1.5
    assert _one(spark, rounded_elapsed("a", "b", "hour"), a=T0, b=T0 + timedelta(microseconds=180_000)) == 0.0001
    assert _one(spark, rounded_elapsed("a", "b", "hour"), a=T0, b=None) is None


def test_shift_time_both_directions(spark):
    assert _one(spark, shift_time("a", -timedelta(hours=4)), a=T0) == T0 - timedelta(hours=4)
    assert _one(spark, shift_time("a", timedelta(days=28)), a=T0) == T0 + timedelta(days=28)
    assert _one(spark, shift_time("a", timedelta(seconds=1.5)), a=T0) == T0 + timedelta(seconds=1.5)


def test_bucket_ids_are_monotone_and_aligned(spark):
    times = [T0 + timedelta(minutes=37 * i) for i in range(200)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    for width in (1, 4, 24, 48):
        rows = df.select("t", bucket_id("t", width).alias("b")).orderBy("t").collect()
        ids = [r["b"] for r in rows]
        assert ids == sorted(ids)
        for r in rows:
            start = datetime(1970, 1, 1) + timedelta(hours=width * r["b"])
            assert start <= r["t"] < start + timedelta(hours=width)
