"""The numbered book of reports: built from one snapshot, with the lines that each report has by itself."""

from __future__ import annotations

from collections import Counter

from compare import multiset
from fixtures import EIGHT_PEOPLE, IRREGULAR_PEOPLE, build_tables
from leavewise import jobs
from leavewise.plans import cohorts, report_book, snapshot


def _odd_folder(spark, tmp_path) -> str:
    """A made-up company with a null salary, a null hire date, rows that come twice and 160 leavers of one year."""
    leavers = [(k, "1993-04-01", [("d001", "1996-04-01")], [(30000 + k % 7, "1996-04-01")]) for k in range(200, 360)]
    tables = build_tables(spark, EIGHT_PEOPLE + IRREGULAR_PEOPLE + leavers).as_dict()
    tables["employees"] = tables["employees"].selectExpr("emp_no", "if(emp_no = 7, null, hire_date) as hire_date")
    pay = tables["salaries"].selectExpr("emp_no", "if(emp_no in (8, 210), null, salary) as salary", "from_date", "to_date")
    tables["salaries"] = pay.union(pay.where("emp_no in (1, 5)"))
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_reports_of_the_book_share_one_snapshot(spark, tmp_path, monkeypatch):
    folder, built = _odd_folder(spark, tmp_path), []
    with monkeypatch.context() as counting:
        for module, name in ((snapshot, "workforce_snapshot"), (cohorts, "cohort_counted")):
            counting.setattr(module, name, lambda *args, f=getattr(module, name), name=name: built.append(name) or f(*args))
        book = jobs.attrition_report_book(spark, folder)
    assert sorted(built) == ["cohort_counted", "workforce_snapshot"]

    lines = Counter(r.report for r in book.collect())
    for name in report_book.SORTED_BY:
        report, kept = getattr(jobs, name)(spark, folder), spark.table(f"sorted_{name}")
        rows = multiset(report.collect())
        assert kept.columns == report.columns and multiset(kept.collect()) == rows
        assert lines[name] == rows.total() > 0
