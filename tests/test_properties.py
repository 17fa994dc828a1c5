"""Properties that hold whatever the data: totals, partitions, settings and plans."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import rows_of
from wardstat.plans import dashboard, questions, rollups

LO, HI = dt.date(2020, 4, 12), dt.date(2022, 8, 1)


def test_bins_and_running_total_preserve_the_total(spark, tables):
    trend = dashboard.national_deaths_trend(spark, tables["odd"], LO, HI)
    total = trend.agg(F.sum("deaths")).first()[0]
    bins = trend.select("bin_start", "bin_deaths").distinct().agg(F.sum("bin_deaths")).first()[0]
    last = trend.orderBy(F.desc("date")).first()["cumulative"]
    assert bins == total == last


def test_binned_history_sums_to_the_daily_history(spark, tables):
    daily = dashboard.state_metric_history(spark, tables["odd"], LO, HI, "TX", "deaths", None)
    binned = dashboard.state_metric_history(spark, tables["odd"], LO, HI, "TX", "deaths", 80)
    assert daily.agg(F.sum("value")).first()[0] == binned.agg(F.sum("value")).first()[0]
    assert binned.count() <= 80


def test_growth_and_decline_partition_the_series(spark, tables):
    phases = questions.state_phases_all(spark, tables["odd"])
    bad = phases.where(F.col("growth").isNull() == F.col("decline").isNull())
    assert bad.count() == 0


def test_daily_history_over_a_range_equals_the_range_totals(spark, tables):
    history = dashboard.state_daily_history(spark, tables["odd"]).where(
        (F.col("date") > F.lit(LO)) & (F.col("date") < F.lit(HI)))
    summed = history.groupBy("state").agg(*[F.sum(c).alias(c) for c in ("deaths", "common_beds", "icu_beds")])
    assert rows_of(summed) == rows_of(dashboard.state_range_totals(spark, tables["odd"], LO, HI))


def test_results_do_not_depend_on_partitioning_or_ansi_mode(spark, tables):
    base = rows_of(rollups.rollup_state_timeseries(spark, tables["odd"]))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert rows_of(rollups.rollup_state_timeseries(spark, tables["odd"])) == base
        assert rows_of(questions.top_states_by_icu_capacity(spark, tables["odd"])) == \
            rows_of(questions.top_states_by_icu_capacity(spark, tables["odd"]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm_and_push_down(spark, tables):
    plans = [
        questions.top_states_by_covid_beds(spark, tables["odd"]),
        questions.deaths_by_state(spark, tables["odd"]),
        dashboard.state_range_totals(spark, tables["odd"]),
        rollups.rollup_state_timeseries(spark, tables["odd"]),
    ]
    for df in plans:
        text = _plan(df)
        assert "EvalPython" not in text and "ArrowEvalPython" not in text
    year_plan = _plan(questions.deaths_by_state(spark, tables["odd"], 2021))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2021/01/01)" in year_plan
    pruned = _plan(questions.top_states_by_covid_beds(spark, tables["odd"]))
    assert "ReadSchema: struct<state:string,date:string,inpatient_beds_used_covid:string>" in pruned
