"""Kept results replace earlier ones, and the study can run twice in a session."""

from __future__ import annotations

from compare import multiset
from leavewise import jobs
from leavewise.operators import drop_result, keep_result
from leavewise.plans import study
from leavewise.sources import load_hr_tables


def test_keep_replaces_and_drop_tolerates_absence(spark):
    drop_result(spark, "kept_for_test")
    first = keep_result(spark.range(3), "kept_for_test")
    assert first.count() == 3
    keep_result(spark.range(5), "kept_for_test", durable=False)
    assert spark.table("kept_for_test").count() == 5
    drop_result(spark, "kept_for_test")
    drop_result(spark, "kept_for_test")
    assert not spark.catalog.tableExists("kept_for_test")


def test_materialized_snapshot_twice_equals_snapshot(spark, sf0001):
    expected = multiset(jobs.workforce_snapshot(spark, sf0001).collect())
    for _ in range(2):
        assert multiset(jobs.materialized_snapshot(spark, sf0001).collect()) == expected
    assert multiset(spark.table(study.SNAPSHOT_VIEW).collect()) == expected


def test_study_reruns_and_matches_its_reports(spark, sf0001):
    tables = load_hr_tables(spark, sf0001)
    first = multiset(study.run_study(tables).band_rate_and_tenure.collect())
    again = study.run_study(tables)
    assert multiset(again.band_rate_and_tenure.collect()) == first
    assert first == multiset(jobs.band_rate_and_tenure(spark, sf0001).collect())
    assert multiset(again.rate_by_department.collect()) == multiset(jobs.rate_by_department(spark, sf0001).collect())
    assert multiset(again.rate_by_cohort_department_band.collect()) == multiset(
        jobs.rate_by_cohort_department_band(spark, sf0001).collect()
    )
    assert spark.table(study.LEAVERS_VIEW).count() == jobs.leavers(spark, sf0001).count()
    study.drop_study(spark)
    study.drop_study(spark)
