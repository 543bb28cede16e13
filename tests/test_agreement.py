"""One person missing from the employee list moves a colleague to another quartile."""

from __future__ import annotations

from leavewise.plans.agreement import band_membership_agreement


def test_missing_person_moves_a_colleague(spark):
    snapshot = spark.createDataFrame(
        [(k, "Sales", 100 * k, None, 0) for k in range(1, 6)],
        "emp_no bigint, dept_name string, salary int, to_date date, departed_employees int",
    )
    employees = spark.createDataFrame([(k, None) for k in range(2, 6)], "emp_no bigint, hire_date date")
    rows = {r.emp_no: r for r in band_membership_agreement(snapshot, employees).collect()}
    # Of five people the first two share band 1; of the four listed ones each has a band.
    assert rows.keys() == {1}
    assert rows[1].reason == "not_in_employees" and rows[1].rate_bands == [1, 0, 0, 0]

    employees = spark.createDataFrame([(k, None) for k in (1, 2, 3, 4)], "emp_no bigint, hire_date date")
    rows = {r.emp_no: r for r in band_membership_agreement(snapshot, employees).collect()}
    assert {k: r.reason for k, r in rows.items()} == {2: "moved", 3: "moved", 4: "moved", 5: "not_in_employees"}
    assert rows[2].rate_bands == [1, 0, 0, 0] and rows[2].tenure_bands == [0, 1, 0, 0]
