"""Physical plans stay on the JVM and never rank growing tables in one task."""

from pyspark.sql import functions as F

from tests.conftest import data_root
from tidewater.operators.keys import dense_keys
from tidewater.plans import dashboards, gold, silver


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_typing_and_modelling_have_no_python_udf(spark):
    root = data_root("sf0.01")
    for df in (
        silver.silver_table(spark, root),
        gold.fact_snapshot(spark, root),
        dashboards.top_by_volume(spark, root),
        dashboards.kpi_cards(spark, root),
    ):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_filters_and_columns_reach_the_scan(spark):
    root = data_root("sf0.01")
    text = dashboards.project_fact(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date" in text


def test_many_buckets_rank_per_bucket_not_globally(spark):
    df = spark.range(5000).select((F.col("id") % 997).alias("a"), F.col("id").alias("b"))
    keyed, n = dense_keys(df, [F.col("a"), F.col("b")], F.col("a").cast("double"), "k", rows_per_bucket=100)
    text = plan_text(keyed)
    assert n == 5000
    windows = [line for line in text.splitlines() if "row_number()" in line]
    assert windows and all("_bucket" in line for line in windows)
    assert sorted(r["k"] for r in keyed.select("k").collect()) == list(range(1, 5001))
