"""Jobs over ``employee_loads``: the keyed employee table (later loads
overwrite earlier ones), projections and filters over it, and the
manager self-join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.hierarchy import totals_below
from sparkworks.operators.keyed import record_versions, upsert_by_key
from sparkworks.session import fresh_path, materialize
from sparkworks.sources.tables import read_table

KEY = ["employee_id"]
VERSION = ["load_file", "line_no"]


def keyed_employees(loads: DataFrame) -> DataFrame:
    """The keyed table after applying all loads in (load_file, line_no)
    order, without the version columns."""
    return upsert_by_key(None, loads, KEY, VERSION).drop(*VERSION)


def employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return keyed_employees(read_table(spark, base_dir, "employee_loads"))


_KEYED_SQL = """
(SELECT * EXCLUDE (load_file, line_no, rn) FROM (
   SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY load_file DESC, line_no DESC) AS rn
   FROM employee_loads) WHERE rn = 1)
"""

KEYED_EMPLOYEES_SQL = f"SELECT * FROM {_KEYED_SQL}"


def projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id, last name, job title and hire date of every employee in the keyed table."""
    return employees(spark, base_dir).select("employee_id", "lastname", "jobtitle", "hiredate")


PROJECTION_SQL = f"SELECT employee_id, lastname, jobtitle, hiredate FROM {_KEYED_SQL}"


def with_title(spark: SparkSession, base_dir: str, title: str = "manager") -> DataFrame:
    """Employees whose job title equals ``title`` exactly (case-sensitive)."""
    return employees(spark, base_dir).where(F.col("jobtitle") == title).select("employee_id", "lastname", "salary")


WITH_TITLE_SQL = f"SELECT employee_id, lastname, salary FROM {_KEYED_SQL} WHERE jobtitle = 'manager'"


def hired_on(spark: SparkSession, base_dir: str, hiredate: str = "2000-02-18") -> DataFrame:
    """Employees whose hire-date text equals ``hiredate`` exactly."""
    return employees(spark, base_dir).where(F.col("hiredate") == hiredate) \
        .select("employee_id", "lastname", "jobtitle", "salary")


HIRED_ON_SQL = f"SELECT employee_id, lastname, jobtitle, salary FROM {_KEYED_SQL} WHERE hiredate = '2000-02-18'"


def salary_equals(spark: SparkSession, base_dir: str, salary: int = 45000) -> DataFrame:
    """Employees with a given salary, with their manager id."""
    return employees(spark, base_dir).where(F.col("salary") == salary) \
        .select("employee_id", "lastname", "salary", "managerid")


SALARY_EQUALS_SQL = f"SELECT employee_id, lastname, salary, managerid FROM {_KEYED_SQL} WHERE salary = 45000"


def lastname_prefix(spark: SparkSession, base_dir: str, prefix: str = "j") -> DataFrame:
    """Employees whose last name starts with ``prefix``, byte for byte."""
    return employees(spark, base_dir).where(F.startswith(F.col("lastname"), F.lit(prefix))) \
        .select("employee_id", "department", "lastname", "jobtitle", "salary")


LASTNAME_PREFIX_SQL = f"""
SELECT employee_id, department, lastname, jobtitle, salary FROM {_KEYED_SQL} WHERE starts_with(lastname, 'j')
"""


def manager_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee with the last name and title of their manager; unknown
    or missing managers drop the employee."""
    staff = materialize(employees(spark, base_dir).select("employee_id", "lastname", "managerid", "jobtitle"))
    managers = staff.select(F.col("employee_id").alias("managerid"), F.col("lastname").alias("manager_lastname"),
                            F.col("jobtitle").alias("manager_title"))
    return staff.join(managers, "managerid").select("employee_id", "lastname", "managerid",
                                                    "manager_lastname", "manager_title")


MANAGER_NAMES_SQL = f"""
SELECT e.employee_id, e.lastname, e.managerid, m.lastname AS manager_lastname, m.jobtitle AS manager_title
FROM {_KEYED_SQL} e JOIN {_KEYED_SQL} m ON e.managerid = m.employee_id
"""


def manager_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct reports, headcount and payroll under each manager, over all
    levels; managers who report to each other in a loop are all above each
    other."""
    staff = employees(spark, base_dir).select(F.col("employee_id").alias("id"), F.col("managerid").alias("parent"), F.col("salary").alias("value"))
    return totals_below(staff).select(F.col("id").alias("employee_id"), "direct", "total", F.col("value_below").alias("payroll"))


MANAGER_ROLLUP_SQL = f"""
WITH RECURSIVE k AS (SELECT employee_id, managerid, salary FROM {_KEYED_SQL}),
above(e, m) AS (
  SELECT employee_id, managerid FROM k
  UNION
  SELECT above.e, k.managerid FROM above JOIN k ON above.m = k.employee_id)
SELECT m.employee_id, count(DISTINCT CASE WHEN e.managerid = m.employee_id THEN e.employee_id END)::BIGINT AS direct,
       count(*)::BIGINT AS total, sum(e.salary)::BIGINT AS payroll
FROM above JOIN k m ON above.m = m.employee_id JOIN k e ON above.e = e.employee_id
WHERE above.e <> above.m GROUP BY m.employee_id
"""


def history(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Every version of each employee's record across the loads, written as a
    table to ``output`` and read back."""
    output = output or fresh_path(spark, "employee_history")
    versions = record_versions(read_table(spark, base_dir, "employee_loads"), "employee_id", VERSION)
    for old, new in (("load_file", "file"), ("line_no", "line")):
        versions = versions.withColumnsRenamed({f"from_{old}": f"from_{new}", f"to_{old}": f"to_{new}"})
    columns = ["employee_id", "version", "from_file", "from_line", "to_file", "to_line"]
    versions.select(*columns, *[c for c in versions.columns if c not in columns]).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


HISTORY_SQL = """
WITH r AS (
  SELECT *, row_number() OVER w AS n, lag((department, lastname, year_with_company, hiredate, jobtitle, salary, managerid, subordinates, address)) OVER w AS before
  FROM employee_loads WINDOW w AS (PARTITION BY employee_id ORDER BY load_file, line_no)),
o AS (
  SELECT *, row_number() OVER w AS version, lead(load_file) OVER w AS to_file, lead(line_no) OVER w AS to_line FROM r
  WHERE n = 1 OR (department, lastname, year_with_company, hiredate, jobtitle, salary, managerid, subordinates, address) IS DISTINCT FROM before
  WINDOW w AS (PARTITION BY employee_id ORDER BY load_file, line_no))
SELECT employee_id, version::INT AS version, load_file AS from_file, line_no AS from_line, to_file, to_line,
       department, lastname, year_with_company, hiredate, jobtitle, salary, managerid, subordinates, address
FROM o
"""
