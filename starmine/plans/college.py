"""The college warehouse: student, course and time dimensions and the enrolment fact.

Sources (under a data folder): ``grade_feed`` (graded enrolments as recorded, with exact
repeats and regrades), ``student_feed`` and ``course_list``.

The fact keeps, per (student, course, term), the latest recorded grade, ties going to the
higher grade with nulls last; rows naming an unknown student or course are quarantined.
Enrolment ids number the loaded rows in recording order with a distributed exact numbering.
Reports compute the fact lazily and average grades with exact half-up rounding.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmine.functions.aggregates import half_up_ratio, mean_half_up, units_of
from starmine.functions.columns import date_key
from starmine.functions.schema import schema
from starmine.operators.checks import missing_references, split_quarantine
from starmine.operators.ranking import row_numbers
from starmine.operators.versions import pick_version
from starmine.operators.warehouse import Warehouse
from starmine.plans.hotel import unique_source_rows
from starmine.session import new_run_dir
from starmine.sources.tables import read_table

DIM_TIME = schema("time_id int, full_date date, day int, month int, year int, semester string")
FACT_ENROLLMENT = schema("enrollment_id bigint, student_id bigint, course_id bigint, time_id int, grade decimal(5,2)")
FACT_COLUMNS = [f.name for f in FACT_ENROLLMENT.fields]
ENROLMENT_KEYS = ["student_id", "course_id", "term_date"]
GRADE_COLUMNS = ["student_id", "course_id", "term_date", "semester", "grade", "recorded_at"]


@dataclass
class CollegeSources:
    grade_feed: DataFrame
    student_feed: DataFrame
    course_list: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "CollegeSources":
        return cls(*[read_table(spark, data_dir, n) for n in ("grade_feed", "student_feed", "course_list")])


def time_dimension(grade_feed: DataFrame) -> DataFrame:
    """One row per term start date; the semester is the smallest label its rows carry."""
    terms = grade_feed.groupBy("term_date").agg(F.min("semester").alias("semester"))
    d = F.col("term_date")
    return terms.select(
        date_key(d).alias("time_id"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        "semester",
    )


def latest_grades(grade_feed: DataFrame) -> DataFrame:
    """Per (student, course, term) the latest recorded row; ties to the higher grade, nulls last."""
    return pick_version(
        grade_feed.select(*GRADE_COLUMNS),
        ENROLMENT_KEYS,
        ["recorded_at", "_has_grade", "grade"],
        latest=True,
        order_exprs={"_has_grade": F.col("grade").isNotNull()},
        check_ties=False,
    ).drop("_ambiguous")


def resolve_enrolments(src: CollegeSources, picked: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantined) enrolments; loaded rows carry ``time_id`` but no id yet."""
    picked = latest_grades(src.grade_feed) if picked is None else picked
    keyed = picked.withColumn("_row", F.concat_ws("|", *[F.col(k).cast("string") for k in ENROLMENT_KEYS]))
    failures = missing_references(
        keyed,
        "_row",
        {"student_id": src.student_feed.select("student_id"), "course_id": src.course_list.select("course_id")},
    )
    clean, quarantined = split_quarantine(keyed, "_row", failures)
    clean = clean.drop("_row").withColumn("time_id", date_key("term_date"))
    return clean, quarantined.drop("_row")


def enrolment_fact(src: CollegeSources) -> DataFrame:
    """The enrolment fact with ids 1, 2, 3, ... in (recorded_at, student, course, term) order."""
    clean, _ = resolve_enrolments(src)
    numbered = row_numbers(clean, ["recorded_at", "student_id", "course_id", "term_date"], "enrollment_id")
    return numbered.select(*FACT_COLUMNS)


def enrolment_rows(src: CollegeSources) -> DataFrame:
    """Loaded enrolments without ids, for reports that do not need them."""
    return resolve_enrolments(src)[0].select("student_id", "course_id", "time_id", "grade")


# ---- warehouse --------------------------------------------------------------------------


def college_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    root = root or new_run_dir(spark, "college_dw")
    return Warehouse(spark, root, "college_dw_" + hashlib.sha1(root.encode()).hexdigest()[:12])


def load_college_warehouse(wh: Warehouse, src: CollegeSources) -> DataFrame:
    """Write the three dimensions, quarantine bad enrolments, then write the fact.

    Student and course keys are checked first (null or conflicting keys are quarantined);
    every table is written as a complete snapshot, so a rerun writes the same tables again.
    """
    for table, source, key in (("dim_student", src.student_feed, "student_id"), ("dim_course", src.course_list, "course_id")):
        good, bad = unique_source_rows(source, key)
        wh.quarantine(table, bad, [key])
        wh.write_snapshot(table, good)
    wh.write_snapshot("dim_time", time_dimension(src.grade_feed))
    clean, quarantined = resolve_enrolments(src)
    wh.quarantine("fact_enrollment", quarantined, ENROLMENT_KEYS)
    numbered = row_numbers(clean, ["recorded_at", "student_id", "course_id", "term_date"], "enrollment_id")
    return wh.write_snapshot("fact_enrollment", numbered.select(*FACT_COLUMNS))


# ---- reports ----------------------------------------------------------------------------


def _star(fact: DataFrame, src: CollegeSources, students: bool = False, courses: bool = False, time: bool = False) -> DataFrame:
    """Inner-join the dimensions a report needs.

    The time dimension has one row per term, so it is broadcast; courses and students are
    left to Spark's size-based choice (broadcast under the threshold, sort-merge beyond).
    """
    out = fact
    if courses:
        courses_df = src.course_list.select("course_id", "course_name", F.col("department").alias("course_department"))
        out = out.join(courses_df, "course_id")
    if time:
        out = out.join(F.broadcast(time_dimension(src.grade_feed).select("time_id", "year", "semester")), "time_id")
    if students:
        out = out.join(src.student_feed.select("student_id", "full_name", "gender"), "student_id")
    return out


def grade_rollup_department_year(fact: DataFrame, src: CollegeSources) -> DataFrame:
    joined = _star(fact, src, courses=True, time=True)
    return joined.groupBy(F.col("course_department").alias("department"), "year").agg(mean_half_up("grade").alias("avg_grade"))


def grade_drilldown_course_term(fact: DataFrame, src: CollegeSources) -> DataFrame:
    joined = _star(fact, src, courses=True, time=True)
    return joined.groupBy("course_name", "year", "semester").agg(mean_half_up("grade").alias("avg_grade"))


def grade_slice_semester(fact: DataFrame, src: CollegeSources, semester: str = "Semester 1") -> DataFrame:
    joined = _star(fact, src, courses=True, time=True).filter(F.col("semester") == semester)
    return joined.groupBy("course_name").agg(mean_half_up("grade").alias("avg_grade"))


def grade_dice_detail(
    fact: DataFrame, src: CollegeSources, gender: str = "Female", year: int = 2024, department: str = "Computer Science"
) -> DataFrame:
    joined = _star(fact, src, students=True, courses=True, time=True).filter(
        (F.col("gender") == gender) & (F.col("year") == year) & (F.col("course_department") == department)
    )
    return joined.select("full_name", "course_name", F.round("grade", 2).cast("decimal(6,2)").alias("grade"))


def student_term_gpa(fact: DataFrame, src: CollegeSources) -> DataFrame:
    joined = _star(fact, src, students=True, time=True)
    return joined.groupBy("full_name", "year", "semester").agg(mean_half_up("grade").alias("gpa"))


def student_term_gpa_wide(fact: DataFrame, src: CollegeSources, years: range = range(2019, 2025)) -> DataFrame:
    """One row per student name, one ``gpa_YYYY_sN`` column per term, in one aggregate.

    Each term column is a filtered mean over the student's rows, so the pivot needs no second
    shuffle after the long form.
    """
    joined = _star(fact, src, students=True, time=True)
    cols = []
    for y in years:
        for n in (1, 2):
            in_term = (F.col("year") == y) & (F.col("semester") == f"Semester {n}")
            joined = joined.withColumn(f"_g_{y}_{n}", F.when(in_term, F.col("grade")))
            cols.append(mean_half_up(f"_g_{y}_{n}").alias(f"gpa_{y}_s{n}"))
    return joined.groupBy("full_name").agg(*cols)


def student_transcript(fact: DataFrame, src: CollegeSources) -> DataFrame:
    """Every enrolment with the credits earned and the average grade up to and including its term.

    Only graded enrolments count; a course taken again earns its credits once. Students are
    dealt out once, and both windows use that: a student's rows are bounded by courses and terms.
    """
    rows = fact.join(src.course_list.select("course_id", "course_name", "credits"), "course_id").repartition("student_id")
    graded = F.when(F.col("grade").isNotNull(), F.col("time_id"))
    first = F.min(graded).over(Window.partitionBy("student_id", "course_id"))
    so_far = Window.partitionBy("student_id").orderBy("time_id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earned = F.when(graded == F.col("_first"), F.col("credits")).otherwise(0).cast("long")
    return rows.withColumn("_first", first).select(
        "student_id", "time_id", "course_id", "course_name", "credits", "grade",
        F.sum(earned).over(so_far).alias("credits_to_date"),
        half_up_ratio(F.sum(units_of("grade")).over(so_far), F.count("grade").over(so_far)).alias("average_to_date"),
    )


# ---- jobs -------------------------------------------------------------------------------


def _src(spark: SparkSession, data_dir: str) -> CollegeSources:
    return CollegeSources.read(spark, data_dir)


def college_time_dimension_job(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the time dimension, one row per term start date in the grade feed."""
    wh = college_warehouse(spark, warehouse_dir)
    return wh.write_snapshot("dim_time", time_dimension(_src(spark, data_dir).grade_feed))


def college_warehouse_load_job(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    wh = college_warehouse(spark, warehouse_dir)
    return load_college_warehouse(wh, _src(spark, data_dir))


def _report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        src = _src(spark, data_dir)
        return fn(enrolment_rows(src), src)

    job.__name__ = fn.__name__ + "_job"
    job.__doc__ = fn.__doc__
    return job


grade_rollup_department_year_job = _report(grade_rollup_department_year)
grade_drilldown_course_term_job = _report(grade_drilldown_course_term)
grade_slice_semester_job = _report(grade_slice_semester)
grade_dice_detail_job = _report(grade_dice_detail)
student_term_gpa_job = _report(student_term_gpa)
student_term_gpa_wide_job = _report(student_term_gpa_wide)
student_transcript_job = _report(student_transcript)


# ---- the same results in SQL ------------------------------------------------------------

ENROLMENT_CTE_SQL = """
WITH g AS (SELECT DISTINCT student_id, course_id, term_date, semester, grade, recorded_at FROM grade_feed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY student_id, course_id, term_date
                               ORDER BY recorded_at DESC, grade DESC NULLS LAST, semester DESC) AS rn
  FROM g
),
kept AS (
  SELECT * FROM ranked
  WHERE rn = 1 AND student_id IN (SELECT student_id FROM student_feed)
    AND course_id IN (SELECT course_id FROM course_list)
),
fact AS (
  SELECT row_number() OVER (ORDER BY recorded_at, student_id, course_id, term_date) AS enrollment_id,
         student_id, course_id, CAST(strftime(term_date, '%Y%m%d') AS INTEGER) AS time_id, grade
  FROM kept
),
dim_time AS (
  SELECT CAST(strftime(term_date, '%Y%m%d') AS INTEGER) AS time_id, term_date AS full_date,
         CAST(day(term_date) AS INTEGER) AS day, CAST(month(term_date) AS INTEGER) AS month,
         CAST(year(term_date) AS INTEGER) AS year, min(semester) AS semester
  FROM grade_feed GROUP BY term_date
)"""


def _mean_sql(col: str) -> str:
    units = f"CAST(sum({col} * 100) AS BIGINT)"
    n = f"count({col})"
    return f"CAST(CAST((2 * abs({units}) + {n}) // (2 * {n}) * sign({units}) AS DECIMAL(8,0)) * 0.01 AS DECIMAL(6,2))"


COLLEGE_TIME_DIMENSION_SQL = ENROLMENT_CTE_SQL + "\nSELECT * FROM dim_time"

COLLEGE_WAREHOUSE_LOAD_SQL = ENROLMENT_CTE_SQL + "\nSELECT * FROM fact"

GRADE_ROLLUP_DEPARTMENT_YEAR_SQL = ENROLMENT_CTE_SQL + f"""
SELECT c.department, t.year, {_mean_sql('f.grade')} AS avg_grade
FROM fact f JOIN course_list c ON f.course_id = c.course_id JOIN dim_time t ON f.time_id = t.time_id
GROUP BY c.department, t.year
"""

GRADE_DRILLDOWN_COURSE_TERM_SQL = ENROLMENT_CTE_SQL + f"""
SELECT c.course_name, t.year, t.semester, {_mean_sql('f.grade')} AS avg_grade
FROM fact f JOIN course_list c ON f.course_id = c.course_id JOIN dim_time t ON f.time_id = t.time_id
GROUP BY c.course_name, t.year, t.semester
"""

GRADE_SLICE_SEMESTER_SQL = ENROLMENT_CTE_SQL + f"""
SELECT c.course_name, {_mean_sql('f.grade')} AS avg_grade
FROM fact f JOIN course_list c ON f.course_id = c.course_id JOIN dim_time t ON f.time_id = t.time_id
WHERE t.semester = 'Semester 1'
GROUP BY c.course_name
"""

GRADE_DICE_DETAIL_SQL = ENROLMENT_CTE_SQL + """
SELECT s.full_name, c.course_name, CAST(round(f.grade, 2) AS DECIMAL(6,2)) AS grade
FROM fact f JOIN student_feed s ON f.student_id = s.student_id
JOIN course_list c ON f.course_id = c.course_id JOIN dim_time t ON f.time_id = t.time_id
WHERE s.gender = 'Female' AND t.year = 2024 AND c.department = 'Computer Science'
"""

STUDENT_TERM_GPA_SQL = ENROLMENT_CTE_SQL + f"""
SELECT s.full_name, t.year, t.semester, {_mean_sql('f.grade')} AS gpa
FROM fact f JOIN student_feed s ON f.student_id = s.student_id JOIN dim_time t ON f.time_id = t.time_id
GROUP BY s.full_name, t.year, t.semester
"""

STUDENT_TERM_GPA_WIDE_SQL = (
    ENROLMENT_CTE_SQL
    + """,
j AS (SELECT s.full_name, t.year, t.semester, f.grade
      FROM fact f JOIN student_feed s ON f.student_id = s.student_id JOIN dim_time t ON f.time_id = t.time_id)
SELECT full_name, """
    + ", ".join(
        _mean_sql(f"CASE WHEN year = {y} AND semester = 'Semester {n}' THEN grade END") + f" AS gpa_{y}_s{n}"
        for y in range(2019, 2025)
        for n in (1, 2)
    )
    + "\nFROM j GROUP BY full_name"
)

STUDENT_TRANSCRIPT_SQL = ENROLMENT_CTE_SQL + f"""
SELECT f.student_id, f.time_id, f.course_id, c.course_name, c.credits, f.grade,
       (SELECT CAST(coalesce(sum(d.credits), 0) AS BIGINT) FROM course_list d WHERE d.course_id IN
         (SELECT e.course_id FROM fact e WHERE e.student_id = f.student_id AND e.time_id <= f.time_id AND e.grade IS NOT NULL)
       ) AS credits_to_date,
       (SELECT {_mean_sql('e.grade')} FROM fact e WHERE e.student_id = f.student_id AND e.time_id <= f.time_id) AS average_to_date
FROM fact f JOIN course_list c ON f.course_id = c.course_id
"""
