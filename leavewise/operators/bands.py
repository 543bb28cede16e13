"""Exact NTILE banding that does not put a whole group into one task.

``NTILE(n) OVER (PARTITION BY g ORDER BY k)`` makes Spark hash every row of a
group into a single task and sort it there. A study bands by department or by
hire year, so a dozen groups carry all rows, and a company-wide cut is one group.
This operator gives the same bands from counts instead:

1. Count rows per (group, first sort key) cell, with map-side combining. Running sums over
   that table give each cell its ranks, and show in which cells a band ends. These cuts,
   fewer than ``n_bands`` for a group, are written down.
2. Every row is compared with the cuts of its group. Unless it lies in a cell that straddles a
   band edge, that gives its band. The table of cuts is tiny, so rows need no shuffle.
3. In the cells that straddle an edge, distinct rows are counted, so a person who holds a third
   of all rows is one of them. They are ranked within ranges of a coarse second key, and the
   ranges' totals are added. Rows equal on every sort key may take any order under NTILE, so
   only how many of them fall in each band is fixed: each distinct row's count is split over the
   bands its ranks cover.
4. Reports that count people add up these counts. Where rows are wanted, that many copies of
   the row are produced per band, in chunks spread over tasks.

The band of rank ``r`` (1-based) in a group of ``n`` rows follows NTILE: with
``q = n div k`` and ``m = n mod k`` the first ``m`` bands hold ``q + 1`` rows and
the others ``q``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavewise.operators.storage import written

_P = "__nt_"
#: Columns that a counted cell gets: its group's size, the rows before it, its first and last band.
_SIZE, _BEFORE, _LOW, _HIGH = f"{_P}n", f"{_P}before", f"{_P}lo", f"{_P}hi"
#: How many rows a counted row stands for, and the cells of its group in which a band ends.
_COUNT, _CUTS = f"{_P}c", f"{_P}cuts"


def ntile_of_rank(rank: str, n: str, n_bands: int) -> Column:
    """Band (1..n_bands) that NTILE assigns to 1-based ``rank`` in a group of ``n`` rows, both SQL expressions.

    With ``q = n div k`` and ``m = n mod k``, ranks up to ``m * (q + 1)`` fill the
    first ``m`` bands of ``q + 1`` rows; later ranks fill bands of ``q`` rows.
    """
    q, m = f"({n} div {n_bands})", f"({n} % {n_bands})"
    big = f"{m} * ({q} + 1)"
    in_big, in_small = f"({rank} - 1) div ({q} + 1)", f"{m} + ({rank} - 1 - {big}) div greatest({q}, 1)"
    return F.expr(f"int(1 + if({rank} <= {big}, {in_big}, {in_small}))")


def _join_cells(rows: DataFrame, cells: DataFrame, keys: Sequence[str], carried: Sequence[str], how: str = "inner") -> DataFrame:
    """Attach cell columns to rows by a null-safe equi-join on ``keys``."""
    renamed = cells.select(*[F.col(k).alias(f"{_P}j_{k}") for k in keys], *carried)
    matches = [F.col(k).eqNullSafe(F.col(f"{_P}j_{k}")) for k in keys]
    return rows.join(renamed, reduce(and_, matches), how).drop(*[f"{_P}j_{k}" for k in keys])


def ntile_bands(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    n_bands: int = 4,
    out: str = "salary_bucket",
    refine: Column | None = None,
    chunk_rows: int = 1 << 20,
) -> DataFrame:
    """Add column ``out`` holding NTILE(``n_bands``) within ``group_by`` in ``order_by`` order.

    ``order_by`` names columns sorted ascending with NULLs first. Rows equal on every
    ``order_by`` column may receive either of two adjacent bands, as with NTILE.
    ``refine`` is an optional coarse key that never decreases as ``order_by[1]`` grows
    (for example ``shiftright(emp_no, 16)``); it splits a large straddling cell, so the
    last window sorts the distinct rows of one id range at most. Every column of ``df`` is kept and must be groupable; the output
    holds the same rows as ``df``, each with its band. ``chunk_rows`` bounds the copies
    of one distinct row that a single task produces.
    """
    if not order_by:
        raise ValueError("order_by needs at least one column")
    whole, shares = _banded(df, list(group_by), list(order_by), df.columns, refine, n_bands)
    return whole.unionByName(_copies(shares, chunk_rows).select(*whole.columns)).withColumnRenamed(_LOW, out)


def ntile_band_counts(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    keep: Sequence[str],
    n_bands: int = 4,
    out: str = "salary_bucket",
    refine: Column | None = None,
    people: str = "people",
) -> DataFrame:
    """How many rows of each kind fall in each band, counted before anything is banded.

    A kind is a combination of ``group_by``, ``order_by[0]`` and ``keep``. Returns the kinds with
    their band in ``out`` and, in ``people``, how many rows this row stands for; add them up by
    the columns wanted. The bands are those of :func:`ntile_bands`, but no row is copied.
    """
    kinds = list(dict.fromkeys([*group_by, order_by[0], *keep]))
    columns = list(dict.fromkeys([*kinds, *order_by]))
    whole, shares = _banded(df.select(*columns), list(group_by), list(order_by), columns, refine, n_bands)
    whole = whole.withColumn(_COUNT, F.lit(1).cast("long"))
    return whole.unionByName(shares).select(*kinds, F.col(_LOW).alias(out), F.col(_COUNT).alias(people))


def _banded(
    df: DataFrame, groups: list[str], order_by: list[str], columns: list[str], refine: Column | None, n_bands: int
) -> tuple[DataFrame, DataFrame]:
    """All rows with their band, but for those of cells on a band edge; and these as counted rows with theirs."""
    key = f"{_P}k0"
    rows = df.withColumn(key, F.struct(F.col(order_by[0]).alias("k")))
    # Written down, so that its size is known: Spark broadcasts it if it is small and shuffles it otherwise.
    cuts = written(_cuts(rows, groups, key, n_bands), "band-cuts")
    if groups:
        rows = _join_cells(rows, cuts, groups, [_CUTS], "left")  # a group within one band has no cut
    else:
        rows = rows.withColumn(_CUTS, cuts.select(_CUTS).scalar())
    # Structs compare with nulls first, as the order of the rows does.
    cut = [f"{_CUTS}[{k}]" for k in range(n_bands - 1)]
    band = ", ".join(["1", "1", *[f"if({c}.key < {key}, {c}.next, null)" for c in cut]])
    edge = ", ".join(["null", *[f"if({c}.key = {key} and {c}.low != {c}.high, {c}, null)" for c in cut]])
    rows = rows.select(*columns, F.expr(f"greatest({band})").alias(_LOW), F.expr(f"coalesce({edge})").alias(_CUTS))
    whole = rows.where(F.col(_CUTS).isNull()).drop(_CUTS)
    at_edge = rows.where(F.col(_CUTS).isNotNull()).selectExpr(*[f"`{c}`" for c in columns], f"{_CUTS}.before {_BEFORE}", f"{_CUTS}.size {_SIZE}")
    cell = list(dict.fromkeys([*groups, order_by[0]]))
    return whole, _edge_shares(at_edge, cell, columns, order_by[1:], refine, n_bands)


def _cuts(rows: DataFrame, groups: list[str], key: str, n_bands: int) -> DataFrame:
    """For each group, an array of ``n_bands - 1`` with the cells (equal ``key``) in which a band ends, then nulls.

    A cut has the cell's ``key``, the bands of its first and last row, the band that comes ``next``,
    the number of rows ``before`` it and the ``size`` of the group.
    """
    cells = rows.groupBy(*groups, key).agg(F.count(F.lit(1)).alias(_COUNT))
    # Two frames of one window, so that the cells are sorted once.
    ordered = Window.partitionBy(*groups).orderBy(key)
    frames = {_SIZE: Window.unboundedFollowing, _BEFORE: Window.currentRow}
    cells = cells.withColumns({name: F.sum(_COUNT).over(ordered.rowsBetween(Window.unboundedPreceding, end)) for name, end in frames.items()})
    cells = _with_bands(cells.withColumn(_BEFORE, F.expr(f"{_BEFORE} - {_COUNT}")), n_bands)
    following = ntile_of_rank(f"least({_BEFORE} + {_COUNT} + 1, {_SIZE})", _SIZE, n_bands)
    cells = cells.withColumn(f"{_P}next", following).where(f"{_LOW} != {_P}next")
    cut = f"struct({key} key, {_LOW} low, {_HIGH} high, {_P}next next, {_BEFORE} before, {_SIZE} size)"
    found = cells.groupBy(*groups).agg(F.expr(f"sort_array(collect_list({cut}))").alias(_CUTS))
    return found.withColumn(_CUTS, F.expr(f"transform(sequence(0, {max(n_bands - 2, 0)}), k -> get({_CUTS}, k))"))


def _with_bands(rows: DataFrame, n_bands: int) -> DataFrame:
    """The bands of the first and the last of the rows that a counted row stands for."""
    ends = {_LOW: f"({_BEFORE} + 1)", _HIGH: f"({_BEFORE} + {_COUNT})"}
    return rows.withColumns({name: ntile_of_rank(rank, _SIZE, n_bands) for name, rank in ends.items()})


def _edge_shares(
    rows: DataFrame, cell: Sequence[str], columns: Sequence[str], rest: Sequence[str], refine: Column | None, n_bands: int
) -> DataFrame:
    """Split the rows of cells on a band edge over their bands, as counts of distinct rows.

    ``rows`` carry the number of rows ranked before their cell and the size of their group.
    Distinct rows are counted once, combined map-side. From that one table come both the number
    of rows in earlier ranges of ``refine`` and, by a window over a single range, the rank of each
    distinct row by the sort keys ``rest`` (then by a hash of the row, since rows tied on every
    sort key may take any order). Its ranks are split over the bands that they cover: the result
    has a row with ``columns`` for each band, the band, and how many copies fall in it.
    """
    part = f"{_P}range"
    carried = [c for c in columns if c not in cell]
    coarse = F.lit(0) if refine is None or not rest else refine
    counted = rows.groupBy(*cell, _BEFORE, _SIZE, coarse.alias(part), *carried).agg(F.count(F.lit(1)).alias(_COUNT))
    order = [F.col(c).asc_nulls_first() for c in rest] + [F.xxhash64(*columns)]
    earlier = Window.partitionBy(*cell, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn(_BEFORE, F.col(_BEFORE) + F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)))
    if refine is not None and rest:
        ranges = counted.groupBy(*cell, part).agg(F.sum(_COUNT).alias(_COUNT))
        lower = Window.partitionBy(*cell).orderBy(F.col(part).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
        ranges = ranges.select(*cell, part, F.sum(_COUNT).over(lower).alias(f"{_P}lower")).where(F.col(f"{_P}lower") > 0)
        placed = _join_cells(placed, ranges, [*cell, part], [f"{_P}lower"], "left")
        placed = placed.withColumn(_BEFORE, F.col(_BEFORE) + F.coalesce(f"{_P}lower", F.lit(0)))
    shares = _with_bands(placed, n_bands).withColumn(_LOW, F.explode(F.sequence(_LOW, _HIGH)))
    # The first ranks of this band and of the next one.
    first, after = (f"{b} * ({_SIZE} div {n_bands}) + least({b}, {_SIZE} % {n_bands}) + 1" for b in (f"({_LOW} - 1)", _LOW))
    share = F.expr(f"least({_BEFORE} + {_COUNT} + 1, {after}) - greatest({_BEFORE} + 1, {first})")
    return shares.withColumn(_COUNT, share).where(F.col(_COUNT) > 0).select(*cell, *carried, _LOW, _COUNT)


def _copies(shares: DataFrame, chunk_rows: int) -> DataFrame:
    """Each row of ``shares`` as often as it counts, in chunks of at most ``chunk_rows`` that are dealt over tasks.

    The chunks are spread only where one row stands for more than ``chunk_rows`` copies.
    """
    whole = F.lit(chunk_rows).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.col(_COUNT) - 1, whole)
    chunks = shares.withColumn(f"{_P}start", F.explode(starts)).repartition(_spread_partitions(shares))
    size = F.least(whole, F.col(_COUNT) - F.col(f"{_P}start"))
    return chunks.withColumn(f"{_P}copy", F.explode(F.sequence(F.lit(1).cast("long"), size)))


def _spread_partitions(df: DataFrame) -> int:
    """Tasks over which copied rows are produced: the session's shuffle partition count."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def ntile_bands_window(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    n_bands: int = 4,
    out: str = "salary_bucket",
) -> DataFrame:
    """The same bands with a plain window, one task per group: the definition to check against."""
    w = (Window.partitionBy(*group_by) if group_by else Window.partitionBy()).orderBy(
        *[F.col(c).asc_nulls_first() for c in order_by]
    )
    return df.withColumn(out, F.ntile(n_bands).over(w))
