"""The enrolment fact loaded from a stream of grades."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starmine.plans import college as C
from starmine.streaming import loads as L


def test_each_batch_picks_its_grades_once(spark, scratch_dir, monkeypatch):
    term, day = date(2024, 1, 8), datetime(2024, 5, 1)
    rows = [
        (1, 7, term, "Semester 1", Decimal("61.00"), day),
        (1, 7, term, "Semester 1", Decimal("75.50"), day.replace(day=2)),
        (2, 7, term, "Semester 1", None, day),
        (9, 8, term, "Semester 1", Decimal("50.00"), day),
    ]
    feed = spark.createDataFrame(
        rows, "student_id long, course_id long, term_date date, semester string, grade decimal(5,2), recorded_at timestamp_ntz"
    )
    feed.coalesce(1).write.parquet(f"{scratch_dir}/staged")
    src = C.CollegeSources(feed, spark.createDataFrame([(1,), (2,)], "student_id long"), spark.createDataFrame([(7,)], "course_id long"))
    picks, latest = spark.sparkContext.accumulator(0), C.latest_grades

    def seen(grade):
        picks.add(1)
        return grade

    monkeypatch.setattr(C, "latest_grades", lambda feed: latest(feed).withColumn("grade", F.udf(seen, "decimal(5,2)")("grade")))
    wh = C.college_warehouse(spark, f"{scratch_dir}/dw")
    fact = L.stream_enrolments(spark, f"{scratch_dir}/staged", src, wh, f"{scratch_dir}/checkpoint")
    assert sorted(r[1:] for r in fact.collect()) == [(1, 7, 20240108, Decimal("75.50")), (2, 7, 20240108, None)]
    held_back = wh.table("fact_enrollment__quarantine").select("student_id", "reason").collect()
    assert [tuple(r) for r in held_back] == [(9, "unknown_course_id;unknown_student_id")]
    assert picks.value == 3
