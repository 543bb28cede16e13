"""The count-based NTILE equals Spark's window NTILE, including ties, NULLs and copies."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leavewise.operators import ntile_bands, ntile_bands_window, ntile_of_rank

ORDER = ["salary", "emp_no", "dept_name"]
SCHEMA = "g int, salary int, emp_no bigint, dept_name string"


def _random_rows(seed: int, n: int, hot: bool = False):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = rng.choice([1, 2, 3, None, 4])
        salary = None if rng.random() < 0.05 else rng.choice(range(40_000, 60_000, 1000))
        if hot and rng.random() < 0.4:
            salary = 50_000
        rows.append((g, salary, rng.randrange(0, 2_000), rng.choice(["A", "B", "C"])))
    rows += rng.sample(rows, n // 20)  # exact copies
    return rows


def _bands(df):
    return Counter(tuple(r) for r in df.select("g", *ORDER, "salary_bucket").collect())


@pytest.mark.parametrize("seed,hot", [(1, False), (2, True), (3, True)])
@pytest.mark.parametrize("refine", [None, 4])
def test_matches_window_ntile(spark, seed, hot, refine):
    df = spark.createDataFrame(_random_rows(seed, 1500, hot), SCHEMA)
    shift = None if refine is None else F.shiftright("emp_no", refine)
    got = ntile_bands(df, ["g"], ORDER, 4, refine=shift)
    want = ntile_bands_window(df, ["g"], ORDER, 4)
    assert _bands(got) == _bands(want)
    assert got.count() == df.count()


def test_company_wide_cut_and_other_band_counts(spark):
    df = spark.createDataFrame(_random_rows(7, 800, True), SCHEMA)
    for k in (3, 4, 10):
        got = ntile_bands(df, [], ORDER, k, refine=F.shiftright("emp_no", 3))
        want = ntile_bands_window(df, [], ORDER, k)
        assert _bands(got) == _bands(want)


@pytest.mark.parametrize("n,sizes", [(3, [1, 1, 1]), (5, [2, 1, 1, 1]), (10, [3, 3, 2, 2]), (1, [1])])
def test_remainders_go_to_first_bands(spark, n, sizes):
    df = spark.createDataFrame([(1, 1000 + i, i, "A") for i in range(n)], SCHEMA)
    got = Counter(r.salary_bucket for r in ntile_bands(df, ["g"], ORDER, 4).collect())
    assert [got[b] for b in sorted(got)] == sizes


def test_rank_formula_matches_ntile_for_every_small_group(spark):
    rows = [(n, r) for n in range(1, 60) for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, r long")
    got = {(x.n, x.r): x.b for x in df.select("n", "r", ntile_of_rank("r", "n", 4).alias("b")).collect()}
    for n in range(1, 60):
        q, m = divmod(n, 4)
        expected, r = [], 0
        for band in range(1, 5):
            expected += [band] * (q + 1 if band <= m else q)
        assert [got[(n, r)] for r in range(1, n + 1)] == expected


def test_higher_band_never_holds_lower_salary(spark):
    df = spark.createDataFrame(_random_rows(11, 1000, True), SCHEMA).where("salary is not null")
    banded = ntile_bands(df, ["g"], ORDER, 4, refine=F.shiftright("emp_no", 2))
    edges = banded.groupBy("g", "salary_bucket").agg(F.min("salary").alias("lo"), F.max("salary").alias("hi")).collect()
    by_group = {}
    for r in edges:
        by_group.setdefault(r.g, []).append((r.salary_bucket, r.lo, r.hi))
    for cells in by_group.values():
        cells.sort()
        for (_, _, hi), (_, lo, _) in zip(cells, cells[1:]):
            assert lo >= hi


def _hot_person_rows():
    # One made-up person holds most rows of group 1: 600 copies in one department,
    # the same salary as a few others, so the copies straddle three band edges.
    rows = [(1, 50_000, 7, "A")] * 600
    rows += [(1, 40_000 + 1000 * (i % 20), 100 + i, "B") for i in range(300)]
    rows += [(1, 50_000, 3, "A"), (1, 50_000, 9, "A"), (1, None, 5, "C"), (2, 45_000, 7, "A")]
    return rows


@pytest.mark.parametrize("chunk_rows", [7, 1 << 20])
@pytest.mark.parametrize("refine", [None, 2])
def test_hot_identical_rows_are_banded_exactly(spark, chunk_rows, refine):
    df = spark.createDataFrame(_hot_person_rows(), SCHEMA)
    shift = None if refine is None else F.shiftright("emp_no", refine)
    got = ntile_bands(df, ["g"], ORDER, 4, refine=shift, chunk_rows=chunk_rows)
    want = ntile_bands_window(df, ["g"], ORDER, 4)
    assert _bands(got) == _bands(want)
    hot_bands = Counter(r.salary_bucket for r in got.where("emp_no = 7 and g = 1").collect())
    assert len(hot_bands) >= 3


def test_rows_tied_on_sort_keys_keep_their_other_columns(spark):
    rng = random.Random(5)
    rows = [(1, 50_000, 7, "A", f"note-{rng.randrange(4)}", i) for i in range(300)]
    rows += [(1, 40_000 + i, 100 + i, "B", "x", -1) for i in range(200)]
    # ``_copy`` is a made-up extra column whose name is close to the operator's own.
    df = spark.createDataFrame(rows, SCHEMA + ", note string, _copy int")
    got = ntile_bands(df, ["g"], ORDER, 4, chunk_rows=11)
    want = ntile_bands_window(df, ["g"], ORDER, 4)
    assert _bands(got) == _bands(want)
    assert Counter(tuple(r) for r in got.drop("salary_bucket").collect()) == Counter(rows)
