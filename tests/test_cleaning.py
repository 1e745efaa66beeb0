import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import feed_frame, feed_row, new_root, write_table
from tidewater.operators import clean, profile
from tidewater.plans import silver

RUN_TS = dt.datetime(2025, 7, 1, 0, 10, tzinfo=dt.timezone.utc)


def test_median_fill_averages_middle_pair_and_spans_dropped_rows(spark):
    rows = [
        feed_row(0, max_supply="1"),
        feed_row(1, max_supply="2"),
        feed_row(2, max_supply="3"),
        feed_row(3, max_supply="10", price=None),
        feed_row(4, max_supply=None),
    ]
    out, fill = clean.silver_rows(feed_frame(spark, rows), RUN_TS, ["ingest_date", "page", "pos"])
    assert fill == 2.5
    kept = {r["pos"]: r["max_supply"] for r in out.collect()}
    assert kept == {0: 1.0, 1: 2.0, 2: 3.0, 4: 2.5}


def test_bad_time_drops_row_and_is_audited(spark):
    root = new_root()
    rows = [feed_row(0), feed_row(1, last_updated="junk"), feed_row(2, last_updated="10:00:00"), feed_row(3, price="n/a")]
    write_table(feed_frame(spark, rows), root, "feed_records")
    audit = silver.cleaning_row_audit(spark, root).first()
    assert (audit["rows_in"], audit["bad_time"], audit["other_dropped"], audit["rows_kept"]) == (4, 2, 1, 1)
    assert silver.silver_table(spark, root, RUN_TS).count() == 1


@pytest.mark.parametrize(
    "values,skew,advice",
    [([1, 2, 3, 6], 1.190340, "median"), ([5, 5, 5], 0.0, "mean"), ([1, 2], None, "mean")],
)
def test_sample_skewness(spark, values, skew, advice):
    df = spark.createDataFrame([(float(v),) for v in values], "x DOUBLE")
    row = profile.profile_skewness(df, "x").first()
    if skew is None:
        assert row["skewness"] is None
    else:
        assert row["skewness"] == pytest.approx(skew, abs=1e-6)
    assert row["recommendation"] == advice


def test_exact_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x DOUBLE")
    row = clean.exact_median(df, "x").first()
    assert (row["n"], row["median"]) == (4, 2.5)


@pytest.mark.parametrize("values_per_bucket", [1, 3, 200_000])
def test_exact_median_matches_sorting_across_buckets(spark, values_per_bucket):
    rng = random.Random(7)
    # One value holds a third of the rows; the rest are spread, with repeats and negatives.
    values = [5.0] * 40 + [float(rng.randint(-30, 60)) for _ in range(80)] + [None] * 5
    for size in (len(values), len(values) - 6):
        part = spark.createDataFrame([(v,) for v in values[:size]], "x DOUBLE")
        kept = sorted(v for v in values[:size] if v is not None)
        n = len(kept)
        expected = (kept[(n - 1) // 2] + kept[n // 2]) / 2
        row = clean.exact_median(part, "x", values_per_bucket=values_per_bucket).first()
        assert (row["n"], row["median"]) == (n, expected)


def test_grouped_exact_medians_match_sorting(spark):
    rng = random.Random(11)
    groups = {g: [float(rng.randint(0, 9)) for _ in range(rng.randint(1, 30))] for g in range(6)}
    # A group holding a third of the rows, all on one value.
    groups[6] = [3.0] * 60
    rows = [(g, v, c) for g, vals in groups.items() for v, c in Counter(vals).items()]
    counts = spark.createDataFrame(rows, "g INT, v DOUBLE, c BIGINT")
    got = {r["g"]: (r["n"], r["median"]) for r in clean.exact_medians(counts, ["g"], "v", "c", 2).collect()}
    expected = {}
    for g, vals in groups.items():
        kept = sorted(vals)
        n = len(kept)
        expected[g] = (n, (kept[(n - 1) // 2] + kept[n // 2]) / 2)
    assert got == expected


@pytest.mark.parametrize("values_per_bucket", [2, 200_000])
def test_scalar_median_probe_and_ranked_path_agree(spark, values_per_bucket):
    values = [4.0, 4.0, 4.0, 1.0, 9.0, 7.0, None, 2.0]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    assert clean.median_value(df, "x", values_per_bucket) == 4.0
    assert clean.median_value(df.where("x < 4"), "x", values_per_bucket) == 1.5


def test_exact_median_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "x DOUBLE")
    row = clean.exact_median(df, "x", values_per_bucket=1).first()
    assert (row["n"], row["median"]) == (0, None)


def test_nulls_profile_reports_only_columns_with_gaps(spark):
    df = spark.createDataFrame([(1, None), (None, None)], "a INT, b INT").withColumn("c", F.lit(1))
    got = {r["column_name"]: r["nulls"] for r in profile.profile_nulls(df, ["a", "b", "c"]).collect()}
    assert got == {"a": 1, "b": 2}


def test_empty_feed_raises_before_writing(spark):
    from tidewater.plans import feed

    root = new_root()
    write_table(feed_frame(spark, []), root, "feed_records")
    with pytest.raises(clean.EmptyInputError):
        feed.feed_gold_star(spark, root)


def test_daily_versions_each_use_their_own_median(spark):
    root = new_root()
    day1, day2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    rows = [feed_row(0, day=day1, max_supply="1"), feed_row(1, day=day1, max_supply=None),
            feed_row(0, day=day2, max_supply="3"), feed_row(1, day=day2, max_supply="5", coin="beta")]
    write_table(feed_frame(spark, rows), root, "feed_records")
    got = {r["run_date"]: (r["rows_in"], r["rows_kept"], r["max_supply_fill"]) for r in silver.daily_version_replay(spark, root).collect()}
    assert got == {day1: (2, 2, 1.0), day2: (4, 4, 3.0)}
