"""Streaming rates: several batches, a stop and a restart, then the batch answer."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from compare import multiset
from leavewise import jobs
from leavewise.sources import load_hr_tables
from leavewise.streaming import (
    department_rates,
    history_stream,
    new_run_folder,
    read_department_rates,
    run_to_completion,
    start_department_rates,
)


def _split(src: str, table: str, dest: str, parts: int) -> list[str]:
    """Write ``table`` as ``parts`` files with rows in reversed, interleaved order."""
    rows = pq.read_table(f"{src}/{table}.parquet")
    n = rows.num_rows
    order = list(range(n - 1, -1, -1))
    paths = []
    for p in range(parts):
        idx = order[p::parts]
        path = f"{dest}/{table}-{p:02d}.parquet"
        pq.write_table(rows.take(idx), path)
        paths.append(path)
    return paths


def test_resume_after_stop_gives_batch_rates(spark, sf0001):
    departments = load_hr_tables(spark, sf0001).departments
    staging = tempfile.mkdtemp(prefix="leavewise-stream-src-")
    live = tempfile.mkdtemp(prefix="leavewise-stream-live-")
    files = _split(sf0001, "dept_emp", staging, 3) + _split(sf0001, "salaries", staging, 3)
    run = new_run_folder(spark, "stream-test")
    out, ckpt = f"{run}/out", f"{run}/ckpt"

    first, rest = files[:2] + files[3:4], files[2:3] + files[4:]
    for f in first:
        os.link(f, os.path.join(live, os.path.basename(f)))
    partial = multiset(run_to_completion(spark, live, out, ckpt, departments).collect())

    for f in rest:
        os.link(f, os.path.join(live, os.path.basename(f)))
    final = run_to_completion(spark, live, out, ckpt, departments)
    expected = multiset(jobs.rate_by_department(spark, sf0001).collect())
    assert multiset(final.collect()) == expected
    assert partial != expected

    again = run_to_completion(spark, live, out, ckpt, departments)
    assert multiset(again.collect()) == expected
    assert multiset(read_department_rates(spark, out).collect()) == expected


def test_one_file_per_batch_merges_summaries(spark, sf0001, monkeypatch):
    monkeypatch.setattr(department_rates, "MERGE_EVERY", 2)
    departments = load_hr_tables(spark, sf0001).departments
    live = tempfile.mkdtemp(prefix="leavewise-stream-chain-")
    _split(sf0001, "dept_emp", live, 3)
    _split(sf0001, "salaries", live, 3)
    run = new_run_folder(spark, "stream-chain-test")
    out = f"{run}/out"
    query = start_department_rates(
        history_stream(spark, live, "dept_emp", max_files_per_trigger=1),
        history_stream(spark, live, "salaries", max_files_per_trigger=1),
        departments,
        out,
        f"{run}/ckpt",
        available_now=True,
    )
    query.awaitTermination()
    batches = {r.batch_id for r in spark.read.parquet(f"{out}/totals").select("batch_id").distinct().collect()}
    assert len(batches) >= 3 and batches == set(range(len(batches)))
    expected = multiset(jobs.rate_by_department(spark, sf0001).collect())
    assert multiset(read_department_rates(spark, out).collect()) == expected


def test_tables_stored_as_folders(spark, sf0001):
    live = tempfile.mkdtemp(prefix="leavewise-stream-folders-")
    for table in ("dept_emp", "salaries"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{live}/{table}.parquet")
    run = new_run_folder(spark, "stream-folders-test")
    final = run_to_completion(spark, live, f"{run}/out", f"{run}/ckpt", load_hr_tables(spark, sf0001).departments)
    assert multiset(final.collect()) == multiset(jobs.rate_by_department(spark, sf0001).collect())
