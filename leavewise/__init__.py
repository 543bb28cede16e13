"""leavewise: workforce turnover analytics on Spark.

From department-assignment and pay histories, leavewise works out who has left,
cuts pay into quartiles within departments or hire-year cohorts, and reports
departure rates and leaver tenure for each group, as composable DataFrame
operations (see :mod:`leavewise.plans`) and runnable jobs (see :mod:`leavewise.jobs`).
"""

__version__ = "0.1.0"
