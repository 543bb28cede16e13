"""Department departure rates kept current while history rows stream in.

Assignment and pay rows arrive as two append-only streams in any order;
``departments`` is a static dimension. Leaving is not monotone (a later open
spell turns a leaver back into current staff), so rates can't be summed up batch
by batch. Summaries of people can:

1. Each batch is reduced to one summary row per person and department with built-in
   aggregations, which combine before the shuffle. Counts add up and the latest
   spell is a maximum, so summaries of several batches merge in any order.
2. The batch's summaries are written under ``<output>/people``. Every
   ``MERGE_EVERY``-th batch writes the merged summaries of all batches so far, so a
   batch reads at most that many folders, however long the stream has run.
3. Rates come from the merged summaries, and the totals are published under
   ``<output>/totals``.

Both go to a new folder ``batch_id=<id>/attempt=<uuid>``, totals last. An attempt counts
once its totals are there. A replayed batch computes the same rows again, and readers take
one attempt per batch, so nothing is counted twice and nothing is deleted. Progress lies in
the checkpoint location, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leavewise.functions import open_flag, pct_half_up
from leavewise.operators.storage import shared_folder
from leavewise.plans.snapshot import _DEPT_BITS, _date_code, ranked_departments
from leavewise.sources.hr import REQUIRED_COLUMNS

#: Every so many batches, the summaries of all people are merged into one folder.
MERGE_EVERY = 16
_SUMMARY = {"open_spells": F.sum, "spell_key": F.max, "pay_rows": F.sum, "open_pay": F.sum}


def history_events(dept_emp: DataFrame, salaries: DataFrame, departments: DataFrame) -> DataFrame:
    """Each history row as a summary of its person: open spells and pay rows, known department.

    ``spell_key`` packs a spell's end date and department rank so that the larger
    key is the later spell, ties going to the lower department code.
    """
    is_open = open_flag("to_date").cast("long")
    ranked = ranked_departments(departments)
    spells = dept_emp.select("emp_no", "dept_no", "to_date").join(ranked, "dept_no", "left")
    spell_key = F.when(
        F.col("dept_rank").isNotNull(),
        F.shiftleft(_date_code("to_date"), _DEPT_BITS) + ((1 << _DEPT_BITS) - 1 - F.col("dept_rank")),
    )
    spell_rows = spells.select(
        "emp_no",
        "dept_name",
        is_open.alias("open_spells"),
        spell_key.alias("spell_key"),
        F.lit(0).cast("long").alias("pay_rows"),
        F.lit(0).cast("long").alias("open_pay"),
    )
    pay_rows = salaries.select(
        "emp_no",
        F.lit(None).cast("string").alias("dept_name"),
        F.lit(0).cast("long").alias("open_spells"),
        F.lit(None).cast("long").alias("spell_key"),
        F.lit(1).cast("long").alias("pay_rows"),
        is_open.alias("open_pay"),
    )
    return spell_rows.unionByName(pay_rows)


def merged_summaries(summaries: DataFrame) -> DataFrame:
    """One row per person and department name; pay and unknown codes have no name."""
    return summaries.groupBy("emp_no", "dept_name").agg(*[how(c).alias(c) for c, how in _SUMMARY.items()])


def department_totals(summaries: DataFrame) -> DataFrame:
    """Leavers and current rows per department, from merged summaries.

    A person has one summary per department they were ever in, so the window stays small.
    """
    person = Window.partitionBy("emp_no")
    whole = summaries.select(
        "dept_name",
        "spell_key",
        "open_spells",
        *[how(c).over(person).alias(f"all_{c}") for c, how in _SUMMARY.items()],
    )
    left = (F.col("all_open_spells") == 0) & (F.col("all_pay_rows") > 0) & (F.col("spell_key") == F.col("all_spell_key"))
    totals = whole.where(F.col("dept_name").isNotNull()).groupBy("dept_name").agg(
        F.count_if(left).alias("departed_employees"),
        F.sum(F.col("open_spells") * F.col("all_open_pay")).alias("current_employees"),
    )
    return totals.where("departed_employees + current_employees > 0")


def _published(spark: SparkSession, output: str, batches: str = "*") -> dict[int, str]:
    """The first complete attempt of each batch, as ``batch_id=<id>/attempt=<uuid>``."""
    try:
        files = spark.read.parquet(f"{output}/totals/batch_id={batches}/attempt=*").inputFiles()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    found: dict[int, str] = {}
    for folder, batch in sorted(re.search(r"(batch_id=(\d+)/attempt=\w+)", f).groups() for f in files):
        found.setdefault(int(batch), folder)
    return found


def _publisher(output: str):
    def publish(events: DataFrame, batch_id: int) -> None:
        spark, attempt = events.sparkSession, f"batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        people = f"{output}/people/{attempt}"
        new = merged_summaries(events)
        merging = batch_id % MERGE_EVERY == 0
        # The last merged batch before this one, and those since.
        since = max(batch_id - 1, 0) // MERGE_EVERY * MERGE_EVERY
        earlier = range(since, batch_id)
        folders = _published(spark, output, f"{{{','.join(map(str, earlier))}}}") if earlier else {}
        if len(folders) < len(earlier):
            raise ValueError(f"{output} lacks published batches before {batch_id}; start with an empty output and checkpoint")
        before = [f"{output}/people/{f}" for f in folders.values()]
        if merging and before:
            new = merged_summaries(new.unionByName(spark.read.schema(new.schema).parquet(*before)))
        new.write.parquet(people)
        everyone = spark.read.schema(new.schema).parquet(people, *([] if merging else before))
        department_totals(merged_summaries(everyone)).coalesce(1).write.parquet(f"{output}/totals/{attempt}")

    return publish


def start_department_rates(
    dept_emp_stream: DataFrame,
    salaries_stream: DataFrame,
    departments: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the streaming query; totals are published under ``output`` after each batch."""
    events = history_events(dept_emp_stream, salaries_stream, departments)
    writer = events.writeStream.foreachBatch(_publisher(output.rstrip("/"))).option("checkpointLocation", checkpoint)
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_department_rates(spark: SparkSession, output: str) -> DataFrame:
    """The latest published totals as ``rate_by_department`` rows."""
    output = output.rstrip("/")
    published = _published(spark, output)
    latest = spark.read.parquet(f"{output}/totals/{published[max(published)]}")
    latest = latest.withColumn("total_employees", F.col("departed_employees") + F.col("current_employees"))
    return latest.select(
        "dept_name",
        "departed_employees",
        "current_employees",
        "total_employees",
        pct_half_up("departed_employees", "total_employees").alias("departure_rate"),
    )


def history_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``, picked up as they appear.

    They are ``<table>.parquet`` and any ``<table>-*.parquet``, each a file or a folder of part files.
    """
    schema = T.StructType([T.StructField(c, t) for c, t in REQUIRED_COLUMNS[table].items()])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}{{,-*}}.parquet")


def run_to_completion(spark: SparkSession, folder: str, output: str, checkpoint: str, departments: DataFrame) -> DataFrame:
    """Process every history file now in ``folder`` (resuming from ``checkpoint``), then
    return the published rates."""
    query = start_department_rates(
        history_stream(spark, folder, "dept_emp"),
        history_stream(spark, folder, "salaries"),
        departments,
        output,
        checkpoint,
        available_now=True,
    )
    query.awaitTermination()
    return read_department_rates(spark, output)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's shared folder (``spark.checkpoint.dir``)."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
