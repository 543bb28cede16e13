"""Plain-SQL definitions of the reports, for checking the Spark plans.

Each constant is a complete query over the four HR tables registered as views
(``employees``, ``departments``, ``dept_emp``, ``salaries``), written in the
SQL dialect DuckDB accepts. They state each report the slow, obvious way:
leavers are picked from every spell x pay-period pair of a person, quartiles
come from ``NTILE`` over a window, and rates use integer arithmetic on
hundredths. The Spark plans reach the same rows by other means (packed
aggregation keys, count-based banding), so agreement between the two is a real
check. Reports without one exact answer (approximate cuts, free-form checks)
have no entry.
"""

from __future__ import annotations

OPEN = "DATE '9999-01-01'"


def _rate(part: str, whole: str) -> str:
    """100 * part / whole rounded half up to 2 places, as DOUBLE; NULL for whole 0."""
    return (
        f"CASE WHEN ({whole}) > 0 THEN "
        f"CAST((CAST({part} AS BIGINT) * 20000 + CAST({whole} AS BIGINT)) // (2 * CAST({whole} AS BIGINT)) AS DOUBLE)"
        f" / 100 END"
    )


def _mean(total: str, count: str) -> str:
    """total / count rounded half away from zero to 2 places, as DOUBLE."""
    s, n = f"CAST({total} AS BIGINT)", f"CAST({count} AS BIGINT)"
    return (
        f"CASE WHEN {n} > 0 AND {s} >= 0 THEN CAST(({s} * 200 + {n}) // (2 * {n}) AS DOUBLE) / 100 "
        f"WHEN {n} > 0 THEN -CAST(((-{s}) * 200 + {n}) // (2 * {n}) AS DOUBLE) / 100 END"
    )


def _years(start: str, end: str) -> str:
    """Completed years from start to end, truncated toward zero."""
    y = f"(year({end}) - year({start}))"
    md_s = f"(month({start}) * 100 + day({start}))"
    md_e = f"(month({end}) * 100 + day({end}))"
    return (
        f"CAST(CASE WHEN {y} > 0 AND {md_e} < {md_s} THEN {y} - 1 "
        f"WHEN {y} < 0 AND {md_e} > {md_s} THEN {y} + 1 ELSE {y} END AS BIGINT)"
    )


def _label(band: str) -> str:
    return (
        f"CASE {band} WHEN 1 THEN 'Q1 - bottom 25% (lowest paid)' WHEN 2 THEN 'Q2 - lower middle 25%' "
        f"WHEN 3 THEN 'Q3 - upper middle 25%' ELSE 'Q4 - top 25% (highest paid)' END"
    )


def _ntile(within: str) -> str:
    part = f"PARTITION BY {within} " if within else ""
    return f"CAST(ntile(4) OVER ({part}ORDER BY salary ASC NULLS FIRST, emp_no, dept_name) AS INTEGER)"


#: Leavers and current staff, built from every spell x pay pair of a person.
SNAPSHOT_CTES = f"""
known_spells AS (
    SELECT d.emp_no, d.dept_no, p.dept_name, d.from_date, d.to_date
    FROM dept_emp d JOIN departments p ON d.dept_no = p.dept_no
),
leaver_ids AS (
    SELECT emp_no FROM dept_emp GROUP BY emp_no
    HAVING count(*) FILTER (WHERE to_date = {OPEN}) = 0
),
leaver_pairs AS (
    SELECT k.emp_no, k.dept_name, s.salary, s.to_date,
           row_number() OVER (PARTITION BY k.emp_no
                              ORDER BY s.to_date DESC NULLS LAST, k.to_date DESC NULLS LAST,
                                       s.salary DESC NULLS LAST, k.dept_no ASC) AS rn
    FROM known_spells k JOIN salaries s ON k.emp_no = s.emp_no
    WHERE k.emp_no IN (SELECT emp_no FROM leaver_ids)
),
leaver_rows AS (
    SELECT emp_no, dept_name, salary, to_date, CAST(1 AS INTEGER) AS departed_employees
    FROM leaver_pairs WHERE rn = 1
),
current_rows AS (
    SELECT k.emp_no, k.dept_name, s.salary, {OPEN} AS to_date, CAST(0 AS INTEGER) AS departed_employees
    FROM known_spells k JOIN salaries s ON k.emp_no = s.emp_no
    WHERE k.to_date = {OPEN} AND s.to_date = {OPEN}
),
snapshot AS (SELECT * FROM current_rows UNION ALL SELECT * FROM leaver_rows),
hired AS (
    SELECT s.*, e.hire_date, CAST(year(e.hire_date) AS INTEGER) AS hire_year,
           {_years("e.hire_date", "s.to_date")} AS tenure_years
    FROM snapshot s JOIN employees e ON s.emp_no = e.emp_no
),
dept_banded AS (SELECT *, {_ntile("dept_name")} AS salary_bucket FROM snapshot),
dept_cells AS (
    SELECT dept_name, salary_bucket,
           count(*) FILTER (WHERE departed_employees = 1) AS departed_employees_count,
           count(*) AS total_employees,
           {_rate("count(*) FILTER (WHERE departed_employees = 1)", "count(*)")} AS departed_rate
    FROM dept_banded GROUP BY dept_name, salary_bucket
),
tenure_cells AS (
    SELECT dept_name, salary_bucket,
           {_mean("sum(tenure_years) FILTER (WHERE departed_employees = 1)",
                  "count(tenure_years) FILTER (WHERE departed_employees = 1)")} AS average_tenure
    FROM (SELECT *, {_ntile("dept_name")} AS salary_bucket FROM hired)
    GROUP BY dept_name, salary_bucket
),
cohort_banded AS (SELECT *, {_ntile("hire_year")} AS salary_bucket FROM hired),
cohort_cells AS (
    SELECT hire_year, salary_bucket,
           count(*) FILTER (WHERE departed_employees = 1) AS departed_employees_count,
           count(*) FILTER (WHERE departed_employees = 0) AS current_employees_count,
           count(*) AS total_employees,
           {_rate("count(*) FILTER (WHERE departed_employees = 1)", "count(*)")} AS pct_of_departed_employees
    FROM cohort_banded GROUP BY hire_year, salary_bucket
),
cohort_dept_cells AS (
    SELECT hire_year, dept_name, salary_bucket,
           count(*) FILTER (WHERE departed_employees = 1) AS departed_employees_count,
           count(*) FILTER (WHERE departed_employees = 0) AS current_employees_count,
           count(*) AS total_employees,
           {_rate("count(*) FILTER (WHERE departed_employees = 1)", "count(*)")} AS pct_of_departed_employees
    FROM cohort_banded GROUP BY hire_year, dept_name, salary_bucket
),
dept_rates AS (
    SELECT dept_name,
           count(*) FILTER (WHERE departed_employees = 1) AS departed_employees,
           count(*) FILTER (WHERE departed_employees = 0) AS current_employees,
           count(*) AS total_employees,
           {_rate("count(*) FILTER (WHERE departed_employees = 1)", "count(*)")} AS departure_rate
    FROM snapshot GROUP BY dept_name
),
pooled_bands AS (
    SELECT salary_bucket, {_label("salary_bucket")} AS salary_category,
           sum(departed_employees_count) AS departed_employees_count,
           sum(total_employees) AS total_employees,
           {_rate("sum(departed_employees_count)", "sum(total_employees)")} AS departed_rate
    FROM dept_cells GROUP BY salary_bucket
),
dept_gap AS (
    SELECT dept_name, bottom_rate, top_rate,
           CAST(round(bottom_rate * 100) - round(top_rate * 100) AS DOUBLE) / 100 AS gap
    FROM (SELECT dept_name,
                 max(departed_rate) FILTER (WHERE salary_bucket = 1) AS bottom_rate,
                 max(departed_rate) FILTER (WHERE salary_bucket = 4) AS top_rate
          FROM dept_cells GROUP BY dept_name)
),
cohort_gap AS (
    SELECT hire_year, bottom_rate, top_rate,
           CAST(round(bottom_rate * 100) - round(top_rate * 100) AS DOUBLE) / 100 AS gap
    FROM (SELECT hire_year,
                 max(pct_of_departed_employees) FILTER (WHERE salary_bucket = 1) AS bottom_rate,
                 max(pct_of_departed_employees) FILTER (WHERE salary_bucket = 4) AS top_rate
          FROM cohort_cells GROUP BY hire_year)
)"""


def _with(body: str) -> str:
    return f"WITH {SNAPSHOT_CTES}\n{body}"


# --- histories -----------------------------------------------------------------

HR_TABLE_COUNTS_SQL = """
SELECT 'employees' AS table_name, count(*) AS row_count FROM employees
UNION ALL SELECT 'departments', count(*) FROM departments
UNION ALL SELECT 'dept_emp', count(*) FROM dept_emp
UNION ALL SELECT 'salaries', count(*) FROM salaries"""

OPEN_ASSIGNMENTS_SQL = f"""
SELECT emp_no, dept_no, from_date, to_date FROM dept_emp WHERE to_date = {OPEN}"""

ASSIGNMENT_PAY_PAIRS_SQL = """
SELECT d.emp_no, d.dept_no, d.to_date AS dept_to_date, s.salary, s.to_date AS pay_to_date
FROM dept_emp d JOIN salaries s ON d.emp_no = s.emp_no"""

NAMED_ASSIGNMENTS_SQL = """
SELECT d.emp_no, d.dept_no, p.dept_name, d.from_date, d.to_date
FROM dept_emp d JOIN departments p ON d.dept_no = p.dept_no"""

UNKNOWN_DEPARTMENT_ASSIGNMENTS_SQL = """
SELECT d.emp_no, d.dept_no, d.from_date, d.to_date FROM dept_emp d
WHERE NOT EXISTS (SELECT 1 FROM departments p WHERE p.dept_no = d.dept_no)"""

LEAVER_ASSIGNMENTS_SQL = f"""
SELECT emp_no, dept_no, from_date, to_date FROM dept_emp d
WHERE NOT EXISTS (SELECT 1 FROM dept_emp o WHERE o.emp_no = d.emp_no AND o.to_date = {OPEN})"""

LATEST_PAY_PER_PERSON_SQL = """
SELECT emp_no, salary, from_date, to_date FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_no
        ORDER BY to_date DESC NULLS LAST, salary DESC NULLS LAST, from_date DESC) AS rn
    FROM salaries) WHERE rn = 1"""

LATEST_ASSIGNMENT_PER_PERSON_SQL = """
SELECT emp_no, dept_no, dept_name, from_date, to_date FROM (
    SELECT d.emp_no, d.dept_no, p.dept_name, d.from_date, d.to_date,
           row_number() OVER (PARTITION BY d.emp_no
               ORDER BY d.to_date DESC NULLS LAST, d.dept_no ASC, d.from_date DESC) AS rn
    FROM dept_emp d JOIN departments p ON d.dept_no = p.dept_no) WHERE rn = 1"""

LATEST_RECORD_PER_PERSON_SQL = _with("""
SELECT emp_no, dept_name, salary, pay_to_date, dept_to_date FROM (
    SELECT k.emp_no, k.dept_name, s.salary, s.to_date AS pay_to_date, k.to_date AS dept_to_date,
           row_number() OVER (PARTITION BY k.emp_no
               ORDER BY s.to_date DESC NULLS LAST, k.to_date DESC NULLS LAST,
                        s.salary DESC NULLS LAST, k.dept_no ASC) AS rn
    FROM known_spells k JOIN salaries s ON k.emp_no = s.emp_no) WHERE rn = 1""")

ORPHAN_HISTORY_PEOPLE_SQL = """
WITH ids AS (SELECT emp_no FROM dept_emp UNION SELECT emp_no FROM salaries)
SELECT i.emp_no,
       (SELECT count(*) FROM dept_emp d WHERE d.emp_no = i.emp_no) AS dept_rows,
       (SELECT count(*) FROM salaries s WHERE s.emp_no = i.emp_no) AS pay_rows
FROM ids i WHERE i.emp_no NOT IN (SELECT emp_no FROM employees)"""

# --- snapshot ------------------------------------------------------------------

LEAVERS_SQL = _with("SELECT * FROM leaver_rows")
CURRENT_STAFF_SQL = _with("SELECT * FROM current_rows")
WORKFORCE_SNAPSHOT_SQL = _with("SELECT * FROM snapshot")
MATERIALIZED_SNAPSHOT_SQL = WORKFORCE_SNAPSHOT_SQL
SNAPSHOT_WITH_HIRE_DATE_SQL = _with(
    "SELECT emp_no, dept_name, salary, to_date, departed_employees, hire_date FROM hired"
)

# --- departments ---------------------------------------------------------------

RATE_BY_DEPARTMENT_SQL = _with("SELECT * FROM dept_rates")
STREAMING_DEPARTMENT_RATES_SQL = RATE_BY_DEPARTMENT_SQL

COMPANY_DEPARTURE_RATE_SQL = _with(f"""
SELECT count(*) FILTER (WHERE departed_employees = 1) AS departed_employees,
       count(*) FILTER (WHERE departed_employees = 0) AS current_employees,
       count(*) AS total_employees,
       {_rate("count(*) FILTER (WHERE departed_employees = 1)", "count(*)")} AS departure_rate
FROM snapshot""")

DEPARTMENT_BANDS_SQL = _with("SELECT * FROM dept_banded")
DEPARTMENT_BAND_COUNTS_SQL = _with("SELECT * FROM dept_cells")
RATE_BY_DEPARTMENT_BAND_SQL = _with(f"""
SELECT dept_name, {_label("salary_bucket")} AS salary_category,
       departed_employees_count, total_employees, departed_rate
FROM dept_cells""")

DEPARTMENT_BAND_EDGES_SQL = _with("""
SELECT dept_name, salary_bucket, count(*) AS people, min(salary) AS min_salary, max(salary) AS max_salary
FROM dept_banded GROUP BY dept_name, salary_bucket""")

DEPARTMENT_BAND_RATE_PIVOT_SQL = _with("""
SELECT dept_name, sum(total_employees) AS people,
       max(departed_rate) FILTER (WHERE salary_bucket = 1) AS rate_q1,
       max(departed_rate) FILTER (WHERE salary_bucket = 2) AS rate_q2,
       max(departed_rate) FILTER (WHERE salary_bucket = 3) AS rate_q3,
       max(departed_rate) FILTER (WHERE salary_bucket = 4) AS rate_q4
FROM dept_cells GROUP BY dept_name""")

DEPARTMENT_CURRENT_HEADCOUNT_SQL = _with("""
SELECT dept_name, count(*) AS current_rows, count(DISTINCT emp_no) AS current_people
FROM snapshot WHERE departed_employees = 0 GROUP BY dept_name""")

LEAVER_SHARE_BY_DEPARTMENT_SQL = _with(f"""
SELECT dept_name, count(*) AS leavers,
       {_rate("count(*)", "(SELECT count(*) FROM snapshot WHERE departed_employees = 1)")} AS share_pct
FROM snapshot WHERE departed_employees = 1 GROUP BY dept_name""")

SHARED_DEPARTMENT_NAMES_SQL = """
SELECT dept_name, count(*) AS code_count FROM departments GROUP BY dept_name HAVING count(*) > 1"""

EMPTY_DEPARTMENTS_SQL = _with("""
SELECT dept_no, dept_name FROM departments
WHERE dept_name NOT IN (SELECT dept_name FROM snapshot)""")

# --- tenure --------------------------------------------------------------------

LEAVER_TENURE_YEARS_SQL = _with("""
SELECT emp_no, dept_name, hire_date, to_date, tenure_years FROM hired WHERE departed_employees = 1""")

LEAVER_TENURE_BY_BAND_SQL = _with("SELECT dept_name, salary_bucket, average_tenure FROM tenure_cells")

BAND_RATE_AND_TENURE_SQL = _with(f"""
SELECT c.dept_name, {_label("c.salary_bucket")} AS salary_category, t.average_tenure,
       c.departed_employees_count, c.total_employees, c.departed_rate
FROM dept_cells c JOIN tenure_cells t ON c.dept_name = t.dept_name AND c.salary_bucket = t.salary_bucket""")
ATTRITION_STUDY_SQL = BAND_RATE_AND_TENURE_SQL

LEAVER_TENURE_BY_DEPARTMENT_SQL = _with(f"""
SELECT dept_name, count(*) AS leavers, {_mean("sum(tenure_years)", "count(tenure_years)")} AS average_tenure
FROM hired WHERE departed_employees = 1 GROUP BY dept_name""")

LEAVER_TENURE_DISTRIBUTION_SQL = _with("""
SELECT dept_name, tenure_years, count(*) AS leavers
FROM hired WHERE departed_employees = 1 AND tenure_years IS NOT NULL GROUP BY dept_name, tenure_years""")

DEPARTURES_BY_EXIT_YEAR_SQL = _with("""
SELECT dept_name, CAST(year(to_date) AS INTEGER) AS exit_year, count(*) AS leavers
FROM leaver_rows GROUP BY dept_name, year(to_date)""")

# --- cohorts -------------------------------------------------------------------

COHORT_BANDS_SQL = _with("""
SELECT emp_no, dept_name, salary, departed_employees, hire_year, salary_bucket FROM cohort_banded""")

RATE_BY_COHORT_BAND_SQL = _with(f"""
SELECT hire_year, {_label("salary_bucket")} AS salary_category, departed_employees_count,
       current_employees_count, total_employees, pct_of_departed_employees
FROM cohort_cells""")

COHORT_DEPARTMENT_BAND_CELLS_SQL = _with("SELECT * FROM cohort_dept_cells")

RATE_BY_COHORT_DEPARTMENT_BAND_SQL = _with(f"""
SELECT hire_year, dept_name, {_label("salary_bucket")} AS salary_category, departed_employees_count,
       current_employees_count, total_employees, pct_of_departed_employees
FROM cohort_dept_cells WHERE departed_employees_count > 30""")

RATE_BY_COHORT_SQL = _with(f"""
SELECT hire_year,
       count(*) FILTER (WHERE departed_employees = 1) AS departed_employees_count,
       count(*) FILTER (WHERE departed_employees = 0) AS current_employees_count,
       count(*) AS total_employees,
       {_rate("count(*) FILTER (WHERE departed_employees = 1)", "count(*)")} AS pct_of_departed_employees
FROM hired GROUP BY hire_year""")

RATE_BY_DEPARTMENT_COHORT_SQL = _with(f"""
SELECT dept_name, hire_year,
       count(*) FILTER (WHERE departed_employees = 1) AS departed_employees_count,
       count(*) FILTER (WHERE departed_employees = 0) AS current_employees_count,
       count(*) AS total_employees,
       {_rate("count(*) FILTER (WHERE departed_employees = 1)", "count(*)")} AS pct_of_departed_employees
FROM hired GROUP BY dept_name, hire_year""")

COHORT_BAND_EDGES_SQL = _with("""
SELECT hire_year, salary_bucket, count(*) AS people, min(salary) AS min_salary, max(salary) AS max_salary
FROM cohort_banded GROUP BY hire_year, salary_bucket""")

COHORT_LEAVER_TENURE_BY_BAND_SQL = _with(f"""
SELECT hire_year, salary_bucket, count(*) FILTER (WHERE departed_employees = 1) AS leavers,
       {_mean("sum(tenure_years) FILTER (WHERE departed_employees = 1)",
              "count(tenure_years) FILTER (WHERE departed_employees = 1)")} AS average_tenure
FROM cohort_banded GROUP BY hire_year, salary_bucket""")

COHORT_DEPARTMENT_HOTSPOTS_SQL = _with(f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY pct_of_departed_employees DESC, hire_year ASC NULLS LAST,
                                   dept_name ASC, salary_category ASC) AS INTEGER) AS hotspot_rank,
           hire_year, dept_name, salary_category, departed_employees_count, total_employees,
           pct_of_departed_employees
    FROM (SELECT hire_year, dept_name, {_label("salary_bucket")} AS salary_category, departed_employees_count,
                 total_employees, pct_of_departed_employees
          FROM cohort_dept_cells WHERE departed_employees_count > 30))
WHERE hotspot_rank <= 10""")

# --- findings ------------------------------------------------------------------

COMPANY_RATE_BY_BAND_SQL = _with("SELECT * FROM pooled_bands")

COMPANY_RATE_BY_BAND_SINGLE_CUT_SQL = _with(f"""
SELECT salary_bucket, {_label("salary_bucket")} AS salary_category,
       count(*) FILTER (WHERE departed_employees = 1) AS departed_employees_count,
       count(*) AS total_employees,
       {_rate("count(*) FILTER (WHERE departed_employees = 1)", "count(*)")} AS departed_rate
FROM (SELECT *, {_ntile("")} AS salary_bucket FROM snapshot) GROUP BY salary_bucket""")

BAND_RATE_STEPS_SQL = _with("""
SELECT b.salary_bucket, b.departed_rate,
       CAST(round(p.departed_rate * 100) - round(b.departed_rate * 100) AS DOUBLE) / 100 AS drop_from_previous
FROM pooled_bands b LEFT JOIN pooled_bands p ON p.salary_bucket = b.salary_bucket - 1""")

DEPARTMENT_RATE_SPREAD_SQL = _with("""
SELECT min(departure_rate) AS min_rate, max(departure_rate) AS max_rate,
       CAST(round(max(departure_rate) * 100) - round(min(departure_rate) * 100) AS DOUBLE) / 100 AS spread
FROM dept_rates""")

DEPARTMENT_BAND_GAP_SQL = _with(
    "SELECT dept_name, bottom_rate, top_rate, gap, gap > 0 AS bottom_is_higher FROM dept_gap"
)

COHORT_BAND_GAP_SQL = _with(
    "SELECT hire_year, bottom_rate, top_rate, gap, gap > 0 AS bottom_is_higher FROM cohort_gap"
)

COHORT_DEPARTMENT_BAND_GAP_SQL = _with("""
SELECT hire_year, dept_name, bottom_rate, top_rate,
       CAST(round(bottom_rate * 100) - round(top_rate * 100) AS DOUBLE) / 100 AS gap,
       round(bottom_rate * 100) - round(top_rate * 100) > 0 AS bottom_is_higher
FROM (SELECT hire_year, dept_name,
             max(pct_of_departed_employees) FILTER (WHERE salary_bucket = 1) AS bottom_rate,
             max(pct_of_departed_employees) FILTER (WHERE salary_bucket = 4) AS top_rate
      FROM cohort_dept_cells GROUP BY hire_year, dept_name)""")

BAND_GAP_CONSISTENCY_SQL = _with("""
SELECT 'department' AS dimension, count(*) AS group_count, count(gap) AS comparable_count,
       count(*) FILTER (WHERE gap > 0) AS holding_count FROM dept_gap
UNION ALL
SELECT 'cohort', count(*), count(gap), count(*) FILTER (WHERE gap > 0) FROM cohort_gap""")

SEVERITY_RANKING_SQL = _with("""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY departed_rate DESC, dept_name ASC) AS INTEGER) AS severity_rank,
           dept_name, departed_rate
    FROM dept_cells WHERE salary_bucket = 1)
WHERE severity_rank <= 3""")

VOLUME_RANKING_SQL = _with(f"""
SELECT volume_rank, dept_name, low_paid_leavers,
       {_rate("low_paid_leavers", "total")} AS share_pct,
       {_rate("running", "total")} AS cumulative_share_pct
FROM (
    SELECT CAST(row_number() OVER w AS INTEGER) AS volume_rank, dept_name,
           departed_employees_count AS low_paid_leavers,
           sum(departed_employees_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           (SELECT sum(departed_employees_count) FROM dept_cells) AS total
    FROM dept_cells WHERE salary_bucket = 1
    WINDOW w AS (ORDER BY departed_employees_count DESC, dept_name ASC))
WHERE volume_rank <= 2""")

LEAVER_TENURE_BAND_GAP_SQL = _with("""
SELECT dept_name, bottom_tenure, top_tenure,
       CAST(round(bottom_tenure * 100) - round(top_tenure * 100) AS DOUBLE) / 100 AS gap,
       round(bottom_tenure * 100) - round(top_tenure * 100) < 0 AS bottom_is_shorter
FROM (SELECT dept_name,
             max(average_tenure) FILTER (WHERE salary_bucket = 1) AS bottom_tenure,
             max(average_tenure) FILTER (WHERE salary_bucket = 4) AS top_tenure
      FROM tenure_cells GROUP BY dept_name)""")

COHORT_BAND_RATE_PIVOT_SQL = _with("""
SELECT hire_year, sum(total_employees) AS people,
       max(pct_of_departed_employees) FILTER (WHERE salary_bucket = 1) AS rate_q1,
       max(pct_of_departed_employees) FILTER (WHERE salary_bucket = 2) AS rate_q2,
       max(pct_of_departed_employees) FILTER (WHERE salary_bucket = 3) AS rate_q3,
       max(pct_of_departed_employees) FILTER (WHERE salary_bucket = 4) AS rate_q4
FROM cohort_cells GROUP BY hire_year""")

# --- data quality --------------------------------------------------------------

MULTI_ROW_SNAPSHOT_PEOPLE_SQL = _with("""
SELECT emp_no, count(*) AS snapshot_rows, count(DISTINCT dept_name) AS departments
FROM snapshot GROUP BY emp_no HAVING count(*) > 1""")

OPEN_PAY_LEAVERS_SQL = _with(f"SELECT emp_no, dept_name, salary FROM leaver_rows WHERE to_date = {OPEN}")

UNPAID_LEAVERS_SQL = f"""
SELECT emp_no, count(*) AS spells FROM dept_emp
WHERE emp_no NOT IN (SELECT emp_no FROM salaries)
GROUP BY emp_no HAVING count(*) FILTER (WHERE to_date = {OPEN}) = 0"""

UNPAID_CURRENT_STAFF_SQL = f"""
SELECT i.emp_no,
       (SELECT count(*) FROM salaries s WHERE s.emp_no = i.emp_no) AS pay_rows,
       (SELECT max(to_date) FROM salaries s WHERE s.emp_no = i.emp_no) AS last_pay_end
FROM (SELECT DISTINCT d.emp_no FROM dept_emp d JOIN departments p ON d.dept_no = p.dept_no
      WHERE d.to_date = {OPEN}) i
WHERE NOT EXISTS (SELECT 1 FROM salaries s WHERE s.emp_no = i.emp_no AND s.to_date = {OPEN})"""

# --- exits, movement and retention ---------------------------------------------

EXIT_REASONS_BY_BAND_SQL = _with(f"""
, reasons AS (
    SELECT b.salary_bucket, b.departed_employees,
           coalesce(nullif(lower(trim(x.reason, E' \\t\\n\\r')), ''), 'unrecorded') AS reason
    FROM dept_banded b LEFT JOIN exits x ON b.emp_no = x.emp_no
),
bands AS (
    SELECT salary_bucket, count(*) AS people, sum(departed_employees) AS leavers FROM reasons GROUP BY salary_bucket
)
SELECT salary_bucket, reason, count(*) AS departed_employees_count,
       {_rate("count(*)", "any_value(leavers)")} AS share_pct, {_rate("count(*)", "any_value(people)")} AS departed_rate
FROM reasons JOIN bands USING (salary_bucket) WHERE departed_employees = 1 GROUP BY salary_bucket, reason""")

EXIT_DATE_RECONCILIATION_SQL = _with(f"""
, people AS (
    SELECT emp_no, emp_no IN (SELECT emp_no FROM dept_emp) AS known, emp_no IN (SELECT emp_no FROM exits) AS form,
           emp_no IN (SELECT emp_no FROM dept_emp WHERE to_date = {OPEN}) AS current,
           (SELECT any_value(exit_date) FROM exits x WHERE x.emp_no = p.emp_no) AS recorded_exit,
           (SELECT any_value(to_date) FROM leaver_rows l WHERE l.emp_no = p.emp_no) AS inferred_exit
    FROM (SELECT emp_no FROM dept_emp UNION SELECT emp_no FROM exits) p
),
found AS (
    SELECT *, CASE WHEN NOT known THEN 'no_history' WHEN form AND current THEN 'recorded_but_current'
                   WHEN current THEN NULL WHEN NOT form THEN 'left_but_unrecorded'
                   WHEN recorded_exit IS NULL OR inferred_exit IS NULL THEN 'date_missing'
                   WHEN inferred_exit = {OPEN} THEN 'pay_never_closed'
                   WHEN inferred_exit <> recorded_exit THEN 'dates_differ' END AS finding
    FROM people
)
SELECT emp_no, finding, recorded_exit, inferred_exit,
       CAST(CASE WHEN finding = 'dates_differ' THEN inferred_exit - recorded_exit END AS INTEGER) AS days_apart
FROM found WHERE finding IS NOT NULL""")

WORKFORCE_MOVEMENT_BY_MONTH_SQL = f"""
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '1986-01-01', DATE '2005-04-01', INTERVAL 1 MONTH) t(d)
),
present AS (
    SELECT DISTINCT day, dept_name, emp_no
    FROM days JOIN dept_emp d ON d.from_date <= day AND day < d.to_date JOIN departments USING (dept_no)
),
anywhere AS (SELECT DISTINCT day, emp_no FROM present),
moves AS (
    SELECT coalesce(o.month, c.month) AS month, coalesce(o.dept_name, c.dept_name) AS dept_name,
           o.emp_no IS NOT NULL AS opening, c.emp_no IS NOT NULL AS closing,
           CASE WHEN o.emp_no IS NULL THEN (c.month, c.emp_no) IN (SELECT (day, emp_no) FROM anywhere)
                ELSE (CAST(o.month + INTERVAL 1 MONTH AS DATE), o.emp_no) IN (SELECT (day, emp_no) FROM anywhere)
           END AS elsewhere
    FROM (SELECT day AS month, dept_name, emp_no FROM present WHERE day < DATE '2005-04-01') o
    FULL JOIN (SELECT CAST(day - INTERVAL 1 MONTH AS DATE) AS month, dept_name, emp_no FROM present
               WHERE day > DATE '1986-01-01') c
      ON o.month = c.month AND o.dept_name = c.dept_name AND o.emp_no = c.emp_no
),
counts AS (
    SELECT month, dept_name, count(*) FILTER (WHERE opening) AS opening_staff,
           count(*) FILTER (WHERE NOT opening AND NOT elsewhere) AS hired,
           count(*) FILTER (WHERE NOT opening AND elsewhere) AS transferred_in,
           count(*) FILTER (WHERE NOT closing AND NOT elsewhere) AS departed,
           count(*) FILTER (WHERE NOT closing AND elsewhere) AS transferred_out,
           count(*) FILTER (WHERE closing) AS closing_staff
    FROM moves GROUP BY month, dept_name
)
SELECT *, {_rate("2 * departed", "opening_staff + closing_staff")} AS turnover_rate FROM counts"""

RETENTION_BY_STARTING_PAY_SQL = f"""
WITH spells AS (
    SELECT emp_no, count(*) FILTER (WHERE to_date = {OPEN}) = 0 AS gone, max(to_date) AS last_end
    FROM dept_emp GROUP BY emp_no
),
pay AS (
    SELECT emp_no, salary FROM salaries WHERE salary IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY from_date, salary) = 1
),
people AS (
    SELECT e.emp_no, e.hire_date, s.gone, coalesce(x.exit_date, s.last_end) AS exit_day, pay.salary
    FROM employees e JOIN spells s USING (emp_no) JOIN pay USING (emp_no) LEFT JOIN exits x USING (emp_no)
    WHERE e.hire_date IS NOT NULL AND (NOT s.gone OR coalesce(x.exit_date, s.last_end) IS NOT NULL)
),
banded AS (
    SELECT CAST(ntile(4) OVER (PARTITION BY year(hire_date) ORDER BY salary, emp_no) AS INTEGER) AS salary_bucket, gone,
           {_years("hire_date", "exit_day")} AS s, {_years("hire_date", "DATE '2005-03-31'")} AS w
    FROM people
),
years AS (
    SELECT salary_bucket, CAST(k AS INTEGER) AS service_year, count(*) AS at_risk,
           count(*) FILTER (WHERE gone AND s = k) AS departed_employees_count
    FROM banded JOIN range(0, 100) r(k) ON w > k AND (NOT gone OR s >= k) GROUP BY salary_bucket, k
)
SELECT *, 100 * product(1 - departed_employees_count / at_risk) OVER (PARTITION BY salary_bucket ORDER BY service_year)
       AS retained_pct
FROM years"""

PAY_EFFECT_AT_EQUAL_TENURE_SQL = _with("""
, pairs AS (
    SELECT h.salary_bucket AS k, CAST(l.departed_employees_count AS DOUBLE) AS a,
           CAST(l.current_employees_count AS DOUBLE) AS b, CAST(h.departed_employees_count AS DOUBLE) AS c,
           CAST(h.current_employees_count AS DOUBLE) AS d, a + b + c + d AS n
    FROM cohort_dept_cells l JOIN cohort_dept_cells h USING (hire_year, dept_name)
    WHERE l.salary_bucket = 1 AND h.salary_bucket > 1
)
SELECT CAST(t.k AS INTEGER) AS compared_bucket, count(n) AS strata,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
       power(sum(a) - sum((a + b) * (a + c) / n), 2)
           / nullif(sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))), 0) AS chi_square
FROM range(2, 5) t(k) LEFT JOIN pairs ON pairs.k = t.k GROUP BY t.k""")

ATTRITION_REPORT_BOOK_SQL = _with("""
, cells AS (
    SELECT 'rate_by_department_band' AS report, NULL AS hire_year, dept_name, salary_bucket, departed_employees_count,
           departed_rate AS value, -departed_rate AS place FROM dept_cells
    UNION ALL SELECT 'leaver_tenure_by_band', NULL, dept_name, salary_bucket, NULL, average_tenure, salary_bucket
    FROM tenure_cells
    UNION ALL SELECT 'rate_by_cohort_band', hire_year, NULL, salary_bucket, departed_employees_count,
           pct_of_departed_employees, -pct_of_departed_employees FROM cohort_cells
    UNION ALL SELECT 'rate_by_cohort_department_band', hire_year, dept_name, salary_bucket, departed_employees_count,
           pct_of_departed_employees, -pct_of_departed_employees FROM cohort_dept_cells WHERE departed_employees_count > 30
)
SELECT report, row_number() OVER (PARTITION BY report ORDER BY place, hire_year NULLS FIRST, dept_name, salary_bucket)
       AS line_no, hire_year, dept_name, salary_bucket, departed_employees_count, value
FROM cells""")


PAY_TRIAL_GROUPS_SQL = _with("""
, single AS (
    SELECT emp_no FROM (SELECT DISTINCT * FROM snapshot) GROUP BY emp_no HAVING count(*) = 1
),
candidates AS (
    SELECT DISTINCT b.emp_no, b.dept_name, CAST(year(e.hire_date) AS INTEGER) AS hire_year, b.salary
    FROM dept_banded b JOIN single USING (emp_no) JOIN employees e USING (emp_no)
    WHERE b.salary_bucket = 1 AND b.departed_employees = 0 AND b.salary IS NOT NULL
      AND e.hire_date IS NOT NULL AND emp_no <> 500
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY dept_name, hire_year ORDER BY salary, emp_no) AS place,
           count(*) OVER (PARTITION BY dept_name, hire_year) AS people
    FROM candidates
),
pairs AS (SELECT *, (place + 1) // 2 AS pair_no FROM placed WHERE place < people OR people % 2 = 0)
SELECT emp_no, dept_name, hire_year, pair_no, salary,
       CASE WHEN (place % 2 = 1) = (md5(concat_ws('|', dept_name, hire_year, pair_no)) < '8') THEN 'raise' ELSE 'control' END
           AS trial_group
FROM pairs""")


def _delivered(table: str, changes: str, columns: str) -> str:
    """History rows not delivered again, plus those of the last delivery per person and start."""
    return f"""{table} AS (
    SELECT {columns} FROM main.{table} h
    WHERE NOT EXISTS (FROM {changes} c WHERE c.emp_no = h.emp_no AND c.from_date = h.from_date)
    UNION ALL SELECT {columns} FROM {changes}
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY emp_no, from_date)
)"""


#: The snapshot built anew from the merged histories.
SNAPSHOT_INCREMENTAL_REFRESH_SQL = f"""
WITH {_delivered("dept_emp", "dept_emp_changes", "emp_no, dept_no, from_date, to_date")},
{_delivered("salaries", "salary_changes", "emp_no, salary, from_date, to_date")},
{SNAPSHOT_CTES}
SELECT * FROM snapshot"""


INPUT_QUALITY_REPORT_SQL = _with(f"""
SELECT 'unknown_department_rows' AS check_name,
       (SELECT count(*) FROM dept_emp d WHERE d.dept_no NOT IN (SELECT dept_no FROM departments)) AS row_count
UNION ALL SELECT 'null_assignment_end_rows', (SELECT count(*) FROM dept_emp WHERE to_date IS NULL)
UNION ALL SELECT 'null_pay_end_rows', (SELECT count(*) FROM salaries WHERE to_date IS NULL)
UNION ALL SELECT 'null_salary_rows', (SELECT count(*) FROM salaries WHERE salary IS NULL)
UNION ALL SELECT 'repeated_assignment_rows',
       (SELECT count(*) FROM dept_emp) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dept_emp))
UNION ALL SELECT 'repeated_pay_rows',
       (SELECT count(*) FROM salaries) - (SELECT count(*) FROM (SELECT DISTINCT * FROM salaries))
UNION ALL SELECT 'history_people_not_in_employees',
       (SELECT count(*) FROM (SELECT emp_no FROM dept_emp UNION SELECT emp_no FROM salaries)
        WHERE emp_no NOT IN (SELECT emp_no FROM employees))
UNION ALL SELECT 'current_without_open_pay',
       (SELECT count(DISTINCT k.emp_no) FROM known_spells k WHERE k.to_date = {OPEN}
        AND NOT EXISTS (SELECT 1 FROM salaries s WHERE s.emp_no = k.emp_no AND s.to_date = {OPEN}))
UNION ALL SELECT 'leavers_without_pay',
       (SELECT count(*) FROM leaver_ids WHERE emp_no NOT IN (SELECT emp_no FROM salaries))
UNION ALL SELECT 'leavers_with_open_pay', (SELECT count(*) FROM leaver_rows WHERE to_date = {OPEN})
UNION ALL SELECT 'people_with_several_snapshot_rows',
       (SELECT count(*) FROM (SELECT emp_no FROM snapshot GROUP BY emp_no HAVING count(*) > 1))""")


#: Staff on every 1 January up to the latest pay change, with pay and department
#: from the latest-starting covering rows, banded within department and year.
RATE_BY_BAND_AT_COMMON_DATE_SQL = f"""
WITH cap AS (
    SELECT CAST(max(greatest(from_date, CASE WHEN to_date <> {OPEN} THEN to_date END)) - INTERVAL 12 MONTH AS DATE) AS cap
    FROM dept_emp
),
years AS (
    SELECT CAST(y AS INTEGER) AS measure_year, make_date(CAST(y AS INTEGER), 1, 1) AS d
    FROM (SELECT unnest(range(
        (SELECT CAST(min(year(from_date)) AS BIGINT) FROM (SELECT from_date FROM dept_emp
                                                            UNION ALL SELECT from_date FROM salaries)),
        (SELECT CAST(year(cap) AS BIGINT) + 1 FROM cap))) AS y)
    WHERE make_date(CAST(y AS INTEGER), 1, 1) <= (SELECT cap FROM cap)
),
pay_on AS (
    SELECT s.emp_no, y.measure_year, s.salary,
           row_number() OVER (PARTITION BY s.emp_no, y.measure_year
                              ORDER BY s.from_date DESC, s.salary DESC NULLS LAST) AS rn
    FROM salaries s JOIN years y ON s.from_date <= y.d AND y.d < s.to_date
),
spell_on AS (
    SELECT d.emp_no, y.measure_year, p.dept_name,
           row_number() OVER (PARTITION BY d.emp_no, y.measure_year ORDER BY d.from_date DESC, d.dept_no) AS rn
    FROM dept_emp d JOIN departments p ON d.dept_no = p.dept_no
    JOIN years y ON d.from_date <= y.d AND y.d < d.to_date
),
status AS (
    SELECT emp_no, count(*) FILTER (WHERE to_date = {OPEN}) AS open_spells, max(to_date) AS last_end
    FROM dept_emp GROUP BY emp_no
),
staff AS (
    SELECT p.emp_no, p.measure_year, s.dept_name, p.salary,
           CASE WHEN st.open_spells = 0 AND st.last_end < make_date(p.measure_year + 1, 1, 1)
                THEN 1 ELSE 0 END AS departed_employees
    FROM pay_on p
    JOIN spell_on s ON s.emp_no = p.emp_no AND s.measure_year = p.measure_year AND s.rn = 1
    JOIN status st ON st.emp_no = p.emp_no
    WHERE p.rn = 1
),
banded AS (SELECT *, {_ntile("measure_year, dept_name")} AS salary_bucket FROM staff)
SELECT make_date(measure_year, 1, 1) AS measure_date, salary_bucket, {_label("salary_bucket")} AS salary_category,
       count(*) FILTER (WHERE departed_employees = 1) AS departed_employees_count,
       count(*) AS total_employees,
       {_rate("count(*) FILTER (WHERE departed_employees = 1)", "count(*)")} AS departed_rate
FROM banded GROUP BY measure_year, salary_bucket"""


#: Report name -> SQL text, for every report with one exact answer.
REPORT_SQL: dict[str, str] = {
    "hr_table_counts": HR_TABLE_COUNTS_SQL,
    "open_assignments": OPEN_ASSIGNMENTS_SQL,
    "assignment_pay_pairs": ASSIGNMENT_PAY_PAIRS_SQL,
    "named_assignments": NAMED_ASSIGNMENTS_SQL,
    "unknown_department_assignments": UNKNOWN_DEPARTMENT_ASSIGNMENTS_SQL,
    "leaver_assignments": LEAVER_ASSIGNMENTS_SQL,
    "latest_pay_per_person": LATEST_PAY_PER_PERSON_SQL,
    "latest_assignment_per_person": LATEST_ASSIGNMENT_PER_PERSON_SQL,
    "latest_record_per_person": LATEST_RECORD_PER_PERSON_SQL,
    "orphan_history_people": ORPHAN_HISTORY_PEOPLE_SQL,
    "leavers": LEAVERS_SQL,
    "current_staff": CURRENT_STAFF_SQL,
    "workforce_snapshot": WORKFORCE_SNAPSHOT_SQL,
    "materialized_snapshot": MATERIALIZED_SNAPSHOT_SQL,
    "snapshot_with_hire_date": SNAPSHOT_WITH_HIRE_DATE_SQL,
    "rate_by_department": RATE_BY_DEPARTMENT_SQL,
    "streaming_department_rates": STREAMING_DEPARTMENT_RATES_SQL,
    "company_departure_rate": COMPANY_DEPARTURE_RATE_SQL,
    "department_bands": DEPARTMENT_BANDS_SQL,
    "department_band_counts": DEPARTMENT_BAND_COUNTS_SQL,
    "rate_by_department_band": RATE_BY_DEPARTMENT_BAND_SQL,
    "department_band_edges": DEPARTMENT_BAND_EDGES_SQL,
    "department_band_rate_pivot": DEPARTMENT_BAND_RATE_PIVOT_SQL,
    "department_current_headcount": DEPARTMENT_CURRENT_HEADCOUNT_SQL,
    "leaver_share_by_department": LEAVER_SHARE_BY_DEPARTMENT_SQL,
    "shared_department_names": SHARED_DEPARTMENT_NAMES_SQL,
    "empty_departments": EMPTY_DEPARTMENTS_SQL,
    "leaver_tenure_years": LEAVER_TENURE_YEARS_SQL,
    "leaver_tenure_by_band": LEAVER_TENURE_BY_BAND_SQL,
    "band_rate_and_tenure": BAND_RATE_AND_TENURE_SQL,
    "attrition_study": ATTRITION_STUDY_SQL,
    "leaver_tenure_by_department": LEAVER_TENURE_BY_DEPARTMENT_SQL,
    "leaver_tenure_distribution": LEAVER_TENURE_DISTRIBUTION_SQL,
    "departures_by_exit_year": DEPARTURES_BY_EXIT_YEAR_SQL,
    "cohort_bands": COHORT_BANDS_SQL,
    "rate_by_cohort_band": RATE_BY_COHORT_BAND_SQL,
    "cohort_department_band_cells": COHORT_DEPARTMENT_BAND_CELLS_SQL,
    "rate_by_cohort_department_band": RATE_BY_COHORT_DEPARTMENT_BAND_SQL,
    "rate_by_cohort": RATE_BY_COHORT_SQL,
    "rate_by_department_cohort": RATE_BY_DEPARTMENT_COHORT_SQL,
    "cohort_band_edges": COHORT_BAND_EDGES_SQL,
    "cohort_leaver_tenure_by_band": COHORT_LEAVER_TENURE_BY_BAND_SQL,
    "cohort_department_hotspots": COHORT_DEPARTMENT_HOTSPOTS_SQL,
    "company_rate_by_band": COMPANY_RATE_BY_BAND_SQL,
    "company_rate_by_band_single_cut": COMPANY_RATE_BY_BAND_SINGLE_CUT_SQL,
    "band_rate_steps": BAND_RATE_STEPS_SQL,
    "department_rate_spread": DEPARTMENT_RATE_SPREAD_SQL,
    "department_band_gap": DEPARTMENT_BAND_GAP_SQL,
    "cohort_band_gap": COHORT_BAND_GAP_SQL,
    "cohort_department_band_gap": COHORT_DEPARTMENT_BAND_GAP_SQL,
    "band_gap_consistency": BAND_GAP_CONSISTENCY_SQL,
    "severity_ranking": SEVERITY_RANKING_SQL,
    "volume_ranking": VOLUME_RANKING_SQL,
    "leaver_tenure_band_gap": LEAVER_TENURE_BAND_GAP_SQL,
    "cohort_band_rate_pivot": COHORT_BAND_RATE_PIVOT_SQL,
    "multi_row_snapshot_people": MULTI_ROW_SNAPSHOT_PEOPLE_SQL,
    "open_pay_leavers": OPEN_PAY_LEAVERS_SQL,
    "unpaid_leavers": UNPAID_LEAVERS_SQL,
    "unpaid_current_staff": UNPAID_CURRENT_STAFF_SQL,
    "input_quality_report": INPUT_QUALITY_REPORT_SQL,
    "rate_by_band_at_common_date": RATE_BY_BAND_AT_COMMON_DATE_SQL,
    "exit_reasons_by_band": EXIT_REASONS_BY_BAND_SQL,
    "exit_date_reconciliation": EXIT_DATE_RECONCILIATION_SQL,
    "workforce_movement_by_month": WORKFORCE_MOVEMENT_BY_MONTH_SQL,
    "retention_by_starting_pay": RETENTION_BY_STARTING_PAY_SQL,
    "pay_effect_at_equal_tenure": PAY_EFFECT_AT_EQUAL_TENURE_SQL,
    "attrition_report_book": ATTRITION_REPORT_BOOK_SQL,
    "pay_trial_groups": PAY_TRIAL_GROUPS_SQL,
    "snapshot_incremental_refresh": SNAPSHOT_INCREMENTAL_REFRESH_SQL,
}
