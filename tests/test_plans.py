"""Physical plans: no Python evaluation, pruned scans, broadcast dimensions, one shuffle for dedup."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tripmart.operators import cleaning
from tripmart.operators.joins import sized_broadcast
from tripmart.plans import analysis, common, publish, quality, staging, star


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_staging_plan_has_no_python_and_prunes_columns(spark, sf_small):
    text = plan_text(common.staged_trips(spark, sf_small))
    assert "Python" not in text and "ArrowEval" not in text
    assert "store_and_fwd_flag" not in text and "congestion_surcharge" not in text
    assert text.count("WindowGroupLimit") >= 1
    assert "RoundRobinPartitioning" not in text


def test_row_reports_read_each_raw_generation_once(spark, sf_small):
    reports = (
        staging.rejection_counts(spark, sf_small),
        staging.duplicate_report(spark, sf_small),
        cleaning.tagged_rows(common.raw_common(spark, sf_small)),
    )
    for report in reports:
        assert plan_text(report).count("FileScan parquet") == 2


def test_audit_reads_the_fact_once_for_keys_and_once_for_dimensions(spark, sf_small):
    # The third scan reads the years alone, for the date dimension.
    assert plan_text(quality.curated_audit(spark, sf_small)).count("curated_trips.parquet") <= 3


def test_star_join_broadcasts_dimensions(spark, sf_small):
    text = plan_text(star.star_join(spark, sf_small))
    assert text.count("BroadcastHashJoin") == 4


def test_audit_anti_join_is_broadcast(spark, sf_small):
    text = plan_text(quality.curated_audit(spark, sf_small))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


def test_analysis_aggregates_partially_before_shuffle(spark, sf_small):
    text = plan_text(analysis.location_patterns(spark, sf_small))
    assert text.count("HashAggregate") >= 2


def test_month_filters_reach_the_parquet_scan(spark, sf_small):
    raw_plan = formatted_plan(staging.scan_raw_periods(spark, sf_small, [(2024, 3)]))
    assert "EqualTo(source_year,2024)" in raw_plan and "EqualTo(source_month,3)" in raw_plan
    fact_plan = formatted_plan(star.scan_partitioned(spark, sf_small, 2022, 5))
    assert "EqualTo(year,2022)" in fact_plan and "EqualTo(month,5)" in fact_plan


def test_two_column_report_reads_two_columns(spark, sf_small):
    text = formatted_plan(quality.check_key_not_null(spark, sf_small))
    assert "ReadSchema: struct<trip_id:string,year:int,month:int>" in text


def test_dimension_over_the_limit_is_not_broadcast(spark):
    facts = spark.range(100).withColumn("k", F.col("id") % 10)
    dim = spark.range(10).withColumnRenamed("id", "k")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # Only the helper's decision counts here, not Spark's own size-based broadcast.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        small = plan_text(facts.join(sized_broadcast(dim, limit=10), "k"))
        large = plan_text(facts.join(sized_broadcast(dim, limit=5), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large


def test_staging_is_written_by_month_after_one_shuffle_without_trip_ids(spark, sf_small):
    text = plan_text(common.staged_by_month(spark, sf_small))
    assert text.count("Exchange ") == 1 and "Exchange rangepartitioning(year" in text
    below = text[text.index("Exchange rangepartitioning") :]
    assert "sha2" not in below


def test_months_are_checked_without_shuffling_trip_ids(spark, sf_small):
    text = plan_text(publish.month_keys(common.curated(spark, sf_small)))
    assert not [line for line in text.splitlines() if "Exchange" in line and "trip_id" in line]


def test_audit_shuffles_no_trip_ids(spark, sf_small):
    text = plan_text(quality.curated_audit(spark, sf_small))
    assert not [line for line in text.splitlines() if "Exchange" in line and "trip_id" in line]


def test_only_repeated_trips_are_shuffled_to_find_duplicates(spark, sf_small, tmp_path):
    tagged = cleaning.tagged_rows(common.raw_common(spark, sf_small))
    tagged.write.parquet(f"{tmp_path}/tagged")
    text = plan_text(cleaning.rejected_rows(spark.read.parquet(f"{tmp_path}/tagged")))
    ranking = text[text.index("WindowGroupLimit") :]
    assert "LeftSemi" in ranking[: ranking.index("FileScan")]
