"""Incremental loads driven by Structured Streaming.

Each feed is read as a file stream and every micro-batch is merged in ``foreachBatch`` by the
same rules as the batch jobs. Progress lives in the stream's checkpoint; the tables written
are the state. Every merge is idempotent (insert-only appends anti-join against what is
already loaded; upserts pick over the union of the held snapshot and the batch), so a batch
replayed after a stop adds nothing twice and the result does not depend on where batches
are cut.

The booking stream must arrive in ``loaded_at`` order, as a staging area written in time order
provides: a booking's first arrival then lands in the first batch that holds the booking, and
later versions are ignored. A different row with the same load time may come in a later batch:
a digest kept with each loaded booking recognises it, and the booking is quarantined then.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmine.functions.columns import date_key
from starmine.functions.schema import schema
from starmine.operators.checks import reference_flags, reference_key_sets
from starmine.operators.ranking import row_numbers
from starmine.operators.versions import AMBIGUOUS, pick_version, row_digest
from starmine.operators.warehouse import Warehouse
from starmine.plans import college as C
from starmine.plans import hotel as H
from starmine.session import Materialiser, shared_dir

ARRIVALS = schema(
    "booking_id bigint, checkin_date date, loaded_at timestamp_ntz, total_amount decimal(10,2), late boolean, digest bigint"
)
DAILY = schema("checkin_date date, revenue decimal(20,2), n_bookings bigint, n_late bigint")


def _run(stream: DataFrame, merge, checkpoint: str, name: str) -> None:
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def late_flag(late_after_days: int) -> F.Column:
    """A booking is late from midnight of check-in day + ``late_after_days`` onward."""
    cutoff = F.date_add("checkin_date", late_after_days).cast("timestamp_ntz")
    return F.col("loaded_at") >= cutoff


def stream_booking_fact(
    spark: SparkSession,
    feed_path: str,
    src: H.HotelSources,
    wh: Warehouse,
    checkpoint: str,
    files_per_trigger: int = 1,
    late_after_days: int = 8,
) -> DataFrame:
    """Load ``fact_booking`` from a stream of staged bookings; returns the fact table.

    Alongside the fact it keeps ``booking_arrivals`` (check-in day, load time and amount of
    every loaded booking, flagged late or on time), ``late_bookings`` as a side output and
    ``revenue_daily``, the running revenue per check-in day over on-time bookings.
    """
    wh.create_table("booking_arrivals", ARRIVALS)
    wh.create_table("late_bookings", ARRIVALS)
    wh.create_table("fact_booking__quarantine", H.kept_bookings(src)[1].schema)
    stream = spark.readStream.schema(src.booking_feed.schema).option("maxFilesPerTrigger", files_per_trigger).parquet(feed_path)

    shared_dir(spark)
    # Dimension key sets are static: checked and prepared once for every micro-batch.
    keys = reference_key_sets(src.reference_keys())
    keep = Materialiser(spark, "booking_stream")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            picked = pick_version(batch, ["booking_id"], ["loaded_at"], latest=False)
            clean, quarantined = H.split_tagged(keep(H.tag_bookings(picked, src, keys)))
            seen = wh.table("fact_booking").select("booking_id").unionByName(
                wh.table("fact_booking__quarantine").select("booking_id")
            )
            # Fixed before any write: the writes below change the tables ``seen`` reads.
            fresh = clean.join(seen, "booking_id", "left_anti").checkpoint()
            wh.quarantine("fact_booking", quarantined.join(seen, "booking_id", "left_anti"), ["booking_id"])
            arrivals = fresh.select(
                "booking_id", "checkin_date", "loaded_at", "total_amount", late_flag(late_after_days).alias("late"),
                row_digest(*batch.columns).alias("digest"),
            )
            # Bookings loaded before of which this batch holds a different row of the same time.
            loaded = wh.table("booking_arrivals").select("booking_id", "loaded_at", "digest", F.col("checkin_date").alias("day"))
            tied = (
                batch.withColumn("new_digest", row_digest(*batch.columns))
                .join(loaded, ["booking_id", "loaded_at"])
                .filter("digest != new_digest")
                .checkpoint()
            )
            reason = F.lit("ambiguous_version").alias("reason")
            wh.quarantine("fact_booking", tied.select(*batch.columns, reason).dropDuplicates(["booking_id"]), ["booking_id"])
            wh.append_unseen("booking_arrivals", arrivals, ["booking_id"])
            wh.append_unseen("late_bookings", arrivals.filter("late"), ["booking_id"])
            wh.append_unseen("fact_booking", fresh.select(*H.FACT_COLUMNS), ["booking_id"])
            # Every check-in day of the batch is recomputed from the arrivals, so a batch
            # replayed after a stop between the appends above still refreshes its days.
            days = batch.select("checkin_date").union(tied.select("day"))
            _refresh_daily(wh, days.distinct())
        finally:
            batch.unpersist()

    _run(stream, merge, checkpoint, "booking_stream")
    return _without_tied(wh, wh.table("fact_booking"))


def _without_tied(wh: Warehouse, bookings: DataFrame) -> DataFrame:
    """Hide loaded bookings that turned out ambiguous later."""
    tied = wh.table("fact_booking__quarantine").filter(F.col("reason").contains("ambiguous_version"))
    return bookings.join(tied.select("booking_id"), "booking_id", "left_anti")


def daily_revenue(arrivals: DataFrame) -> DataFrame:
    on_time = ~F.col("late")
    return arrivals.groupBy("checkin_date").agg(
        F.sum(F.when(on_time, F.col("total_amount"))).alias("revenue"),
        F.count_if(on_time).alias("n_bookings"),
        F.count_if(F.col("late")).alias("n_late"),
    )


def _refresh_daily(wh: Warehouse, touched: DataFrame) -> None:
    """Recompute the touched days from the arrivals; the other days keep their rows."""
    held = wh.snapshot("revenue_daily", DAILY)
    recomputed = daily_revenue(_without_tied(wh, wh.table("booking_arrivals")).join(touched, "checkin_date", "left_semi"))
    kept = held.join(touched, "checkin_date", "left_anti")
    wh.write_snapshot("revenue_daily", kept.unionByName(recomputed.select(*[f.name for f in DAILY.fields])))


def stream_guest_merge(spark: SparkSession, feed_path: str, feed_schema: T.StructType, wh: Warehouse, checkpoint: str,
                       files_per_trigger: int = 1) -> DataFrame:
    """Keep each guest's latest version from a stream of guest changes; returns the dimension."""
    stream = spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", files_per_trigger).parquet(feed_path)

    state_schema = T.StructType([*[feed_schema[c] for c in H.GUEST_COLUMNS], T.StructField(AMBIGUOUS, T.BooleanType())])

    def merge(batch: DataFrame, epoch_id: int) -> None:
        parts = wh.touched_parts(batch, ["cust_id"])
        merged = H.latest_guest_versions(batch, wh.state("guest_state", state_schema, parts))
        wh.write_state("guest_state", merged, ["cust_id"], parts)
        tied = wh.state("guest_state", state_schema, parts).filter(AMBIGUOUS).drop(AMBIGUOUS)
        wh.quarantine("guest_state", tied.withColumn("reason", F.lit("ambiguous_latest_version")), ["cust_id"])

    _run(stream, merge, checkpoint, "guest_stream")
    return wh.state("guest_state", state_schema).filter(~F.col(AMBIGUOUS)).select(*H.GUEST_COLUMNS)


ENROLMENT_STATE = schema(
    "enrollment_id bigint, student_id bigint, course_id bigint, term_date date, semester string, "
    "grade decimal(5,2), recorded_at timestamp_ntz"
)


def stream_enrolments(spark: SparkSession, feed_path: str, src: C.CollegeSources, wh: Warehouse, checkpoint: str,
                      files_per_trigger: int = 1) -> DataFrame:
    """Upsert the enrolment fact from a stream of recorded grades; returns the fact.

    The held state is each enrolment's latest row with its id; a batch is merged by picking
    over held and new rows, so a regrade replaces the held grade and an older row never does.
    New enrolments get ids above the largest held one. Only parts that the batch touches are
    read and written, but for the held ids' maximum.
    """
    stream = spark.readStream.schema(src.grade_feed.schema).option("maxFilesPerTrigger", files_per_trigger).parquet(feed_path)

    references = {"course_id": src.course_list.select("course_id"), "student_id": src.student_feed.select("student_id")}
    keys = reference_key_sets(references)
    keep = Materialiser(spark, "grade_stream")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        parts = wh.touched_parts(batch, C.ENROLMENT_KEYS)
        held = wh.state("enrolment_state", ENROLMENT_STATE, parts)
        rows = held.drop("enrollment_id").unionByName(batch.select(*C.GRADE_COLUMNS))
        ids = held.select(*C.ENROLMENT_KEYS, "enrollment_id")
        flagged, reason = reference_flags(C.latest_grades(rows).join(ids, C.ENROLMENT_KEYS, "left"), references, keys)
        # Written once: several writes and the numbering below read it.
        picked = keep(flagged.select(*C.GRADE_COLUMNS, "enrollment_id", reason.alias("reason")))
        wh.quarantine("fact_enrollment", picked.filter("reason != ''").drop("enrollment_id"), C.ENROLMENT_KEYS)
        with_ids = picked.filter("reason = ''").drop("reason")
        top = wh.state("enrolment_state", ENROLMENT_STATE).agg(F.coalesce(F.max("enrollment_id"), F.lit(0)).alias("_top"))
        new = with_ids.filter(F.col("enrollment_id").isNull()).drop("enrollment_id")
        numbered = row_numbers(new, ["recorded_at", "student_id", "course_id", "term_date"], "_r")
        numbered = numbered.withColumn("_k", F.lit(1)).join(F.broadcast(top.withColumn("_k", F.lit(1))), "_k")
        fresh = numbered.select(*C.GRADE_COLUMNS, (F.col("_top") + F.col("_r")).alias("enrollment_id"))
        old = with_ids.filter(F.col("enrollment_id").isNotNull()).select(*C.GRADE_COLUMNS, "enrollment_id")
        merged = old.unionByName(fresh).select(*ENROLMENT_STATE.names)
        wh.write_state("enrolment_state", merged, C.ENROLMENT_KEYS, parts)

    _run(stream, merge, checkpoint, "grade_stream")
    state = wh.state("enrolment_state", ENROLMENT_STATE)
    return state.select("enrollment_id", "student_id", "course_id", date_key("term_date").alias("time_id"), "grade")
