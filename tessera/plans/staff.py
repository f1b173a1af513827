"""Staff and hierarchy jobs: salary rankings and summaries, category tree, reporting loops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import endless_chains, level_order, totals_below
from tessera.operators.windows import rank_desc_by_levels
from tessera.session import Tables


def salary_rank_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank by salary within department, highest first, gaps after ties, NULLs last."""
    emp = Tables(spark, data_dir)("employees").select("employee_id", "department_id", "salary")
    return rank_desc_by_levels(emp, "department_id", "salary", "salary_rank")


def department_salary_summary(spark: SparkSession, data_dir: str, min_avg: float = 60000.0) -> DataFrame:
    """Mean and maximum salary per department name above ``min_avg``, highest mean first."""
    t = Tables(spark, data_dir)
    deps = t("departments").select("department_id", "department_name")
    return (t("employees").join(deps, "department_id")
            .groupBy("department_name")
            .agg(F.avg("salary").cast("double").alias("avg_salary"), F.max("salary").alias("max_salary"),
                 F.count(F.lit(1)).alias("employee_count"))
            .where(F.col("avg_salary") > min_avg).orderBy(F.col("avg_salary").desc()))


def above_department_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paid strictly more than their department's mean (compared exactly)."""
    emp = Tables(spark, data_dir)("employees").where(F.col("department_id").isNotNull() & F.col("salary").isNotNull())
    stats = emp.groupBy(F.col("department_id").alias("_d")).agg(F.sum("salary").alias("_s"),
                                                                 F.count("salary").alias("_n"))
    return (emp.join(stats, emp["department_id"] == F.col("_d"))
            .where(F.col("salary") * F.col("_n") > F.col("_s"))
            .select("employee_id", "employee_name", "department_id", "salary",
                    (F.col("_s") / F.col("_n")).cast("double").alias("department_avg")))


def top_two_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and second-highest distinct salary per department (NULL department included)."""
    emp = Tables(spark, data_dir)("employees").select("department_id", "salary")
    top = emp.groupBy("department_id").agg(F.max("salary").alias("highest_salary"))
    second = (emp.join(top.withColumnRenamed("department_id", "_d"), emp["department_id"].eqNullSafe(F.col("_d")))
              .where(F.col("salary") < F.col("highest_salary"))
              .groupBy("_d").agg(F.max("salary").alias("second_salary")))
    return top.join(second, top["department_id"].eqNullSafe(second["_d"]), "left") \
        .select("department_id", "highest_salary", "second_salary")


def second_highest_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salary at rank two over all employees; NULL when the top salary is tied."""
    emp = Tables(spark, data_dir)("employees").where(F.col("salary").isNotNull())
    top2 = emp.groupBy("salary").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("salary").desc()).limit(2)
    return top2.agg(F.when((F.max_by("n", "salary") == 1) & (F.count(F.lit(1)) == 2), F.min("salary"))
                    .alias("second_salary"))


def category_level_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and left-to-right position of every category reached from a root."""
    return level_order(Tables(spark, data_dir)("categories"), "category_id", "parent_id")


def reporting_cycle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose chain of managers never ends, and whether they sit on the loop."""
    return endless_chains(Tables(spark, data_dir)("employees"), "employee_id", "manager_id")


def staff_cost_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count and salaries of everyone below each manager, at any depth.

    Where a reporting line runs in a circle, all in the circle are each other's staff.
    """
    employees = Tables(spark, data_dir)("employees").select("employee_id", "manager_id", "salary")
    direct = employees.where("employee_id <> manager_id").groupBy(F.col("manager_id").alias("employee_id")) \
        .agg(F.count("*").alias("direct_staff"))
    return totals_below(employees, "employee_id", "manager_id", "salary").where("below > 0").join(direct, "employee_id") \
        .select("employee_id", "direct_staff", F.col("below").alias("all_staff"), F.col("total").cast("decimal(28,2)").alias("salary_total"))


# Reference SQL (DuckDB) for the jobs above, over tables registered under their names.
SALARY_RANK_IN_DEPARTMENT_SQL = """
SELECT employee_id, department_id, salary,
       CAST(rank() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS LAST) AS INTEGER) AS salary_rank
FROM employees
"""

DEPARTMENT_SALARY_SUMMARY_SQL = """
SELECT d.department_name, CAST(avg(e.salary) AS DOUBLE) AS avg_salary, max(e.salary) AS max_salary,
       count(*) AS employee_count
FROM employees e JOIN departments d ON e.department_id = d.department_id
GROUP BY 1 HAVING avg(e.salary) > 60000 ORDER BY avg_salary DESC
"""

ABOVE_DEPARTMENT_AVERAGE_SQL = """
WITH a AS (SELECT department_id, avg(salary) AS av FROM employees WHERE department_id IS NOT NULL GROUP BY 1)
SELECT e.employee_id, e.employee_name, e.department_id, e.salary, CAST(a.av AS DOUBLE) AS department_avg
FROM employees e JOIN a ON e.department_id = a.department_id WHERE e.salary > a.av
"""

TOP_TWO_SALARIES_SQL = """
WITH m AS (SELECT department_id, max(salary) AS mx FROM employees GROUP BY 1)
SELECT m.department_id, m.mx AS highest_salary,
       (SELECT max(e.salary) FROM employees e
        WHERE e.department_id IS NOT DISTINCT FROM m.department_id AND e.salary < m.mx) AS second_salary
FROM m
"""

SECOND_HIGHEST_SALARY_SQL = """
SELECT (SELECT max(salary) FROM (SELECT salary, rank() OVER (ORDER BY salary DESC) AS r
                                 FROM employees WHERE salary IS NOT NULL) WHERE r = 2) AS second_salary
"""

REPORTING_CYCLE_CHECK_SQL = """
WITH RECURSIVE walk(start_id, cur, steps) AS (
  SELECT employee_id, employee_id, 0 FROM employees
  UNION ALL
  SELECT w.start_id, e.manager_id, w.steps + 1 FROM walk w JOIN employees e ON e.employee_id = w.cur
  WHERE e.manager_id IS NOT NULL AND e.manager_id IN (SELECT employee_id FROM employees)
        AND w.steps <= (SELECT count(*) FROM employees)
)
SELECT start_id AS employee_id,
       bool_or(cur = start_id AND steps > 0) AS on_cycle
FROM walk GROUP BY start_id HAVING max(steps) > (SELECT count(*) FROM employees)
"""

STAFF_COST_BY_MANAGER_SQL = """
WITH RECURSIVE steps AS (SELECT e.employee_id, e.manager_id FROM employees e JOIN employees m ON e.manager_id = m.employee_id),
below(staff, boss) AS (
  SELECT employee_id, manager_id FROM steps
  UNION SELECT b.staff, s.manager_id FROM below b JOIN steps s ON b.boss = s.employee_id)
SELECT boss AS employee_id, (SELECT count(*) FROM steps s WHERE s.manager_id = boss AND s.employee_id <> boss) AS direct_staff,
       count(*) AS all_staff, CAST(coalesce(sum(salary), 0) AS DECIMAL(28, 2)) AS salary_total
FROM below JOIN employees ON staff = employee_id WHERE staff <> boss GROUP BY boss
"""
