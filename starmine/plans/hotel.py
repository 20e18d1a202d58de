"""The hotel warehouse: calendar, guest/hotel/room/employee dimensions and the booking fact.

Source tables (under a data folder): ``booking_feed`` (staged bookings, the only large one),
``guest_feed`` (guest change feed), and the fixed lists ``hotel_list``, ``room_list`` and
``staff_list``.

The booking fact is computed lazily by :func:`kept_bookings` so that every report on it is
one optimised Spark plan; the ``*_load`` jobs write it, and the dimensions, to a
:class:`~starmine.operators.warehouse.Warehouse`, checking keys and references first,
quarantining bad rows with a reason and appending only unseen keys, so reruns and resumed
runs add nothing twice.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmine.functions.columns import capitalise_first, date_key
from starmine.functions.schema import schema
from starmine.operators.checks import reference_flags
from starmine.operators.joins import with_scalars
from starmine.operators.olap import labelled_cube, rollup
from starmine.operators.versions import AMBIGUOUS, first_rows, pick_version, row_digest
from starmine.operators.warehouse import Warehouse
from starmine.session import Materialiser, new_run_dir
from starmine.sources.tables import read_table

DIM_DATE = schema(
    "date_id int, full_date date, day int, month int, year int, weekday_name string, is_weekend boolean"
)
DIM_CUSTOMERS = schema(
    "cust_id bigint, full_name string, gender string, phone_number string, email string, country string"
)
DIM_HOTEL = schema(
    "hotel_id bigint, hotel_name string, city string, state string, country string, star_rating int"
)
DIM_ROOM = schema(
    "room_id bigint, room_number string, room_type string, bed_type string, price_per_night decimal(10,2)"
)
DIM_EMPLOYEE = schema(
    "employee_id bigint, full_name string, position string, department string, contact_number string"
)
FACT_BOOKING = schema(
    "booking_id bigint, customer_id bigint, hotel_id bigint, room_id bigint, employee_id bigint, "
    "checkin_date_id int, checkout_date_id int, total_nights int, total_amount decimal(10,2)"
)
FACT_COLUMNS = [f.name for f in FACT_BOOKING.fields]
GUEST_COLUMNS = ["cust_id", "full_name", "gender", "phone_number", "email", "country", "updated_at"]

# Foreign key column of the fact -> (source table, its key column).
FACT_REFERENCES = {
    "customer_id": ("guest_feed", "cust_id"),
    "hotel_id": ("hotel_list", "hotel_id"),
    "room_id": ("room_list", "room_id"),
    "employee_id": ("staff_list", "employee_id"),
}


@dataclass
class HotelSources:
    booking_feed: DataFrame
    guest_feed: DataFrame
    hotel_list: DataFrame
    room_list: DataFrame
    staff_list: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "HotelSources":
        return cls(*[read_table(spark, data_dir, n) for n in
                     ("booking_feed", "guest_feed", "hotel_list", "room_list", "staff_list")])

    def reference_keys(self) -> dict[str, DataFrame]:
        return {col: getattr(self, table).select(key) for col, (table, key) in FACT_REFERENCES.items()}


# ---- calendar ---------------------------------------------------------------------------


def calendar(booking_feed: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest check-in or check-out date.

    The span is one small aggregate; the days are generated from it, one row per day, so the
    result is bounded by the calendar span, not by the number of bookings.
    """
    span = booking_feed.agg(
        F.least(F.min("checkin_date"), F.min("checkout_date")).alias("lo"),
        F.greatest(F.max("checkin_date"), F.max("checkout_date")).alias("hi"),
    )
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return calendar_rows(days)


def calendar_between(spark: SparkSession, first_day: str, last_day: str) -> DataFrame:
    """One row per day of a given range, both ends included; none if it ends before it starts."""
    span = spark.range(1).select(F.lit(first_day).cast("date").alias("lo"), F.lit(last_day).cast("date").alias("hi"))
    days = span.filter("lo <= hi").select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return calendar_rows(days)


def calendar_rows(days: DataFrame) -> DataFrame:
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_id"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def upsert_calendar(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Insert missing days; for a day already present overwrite only ``full_date``."""
    e, n = existing.alias("e"), new.alias("n")
    joined = e.join(n, F.col("e.date_id") == F.col("n.date_id"), "full_outer")
    cols = []
    for f in DIM_DATE.fields:
        if f.name == "full_date":
            cols.append(F.coalesce(F.col("n.full_date"), F.col("e.full_date")).alias("full_date"))
        else:
            cols.append(
                F.when(F.col("e.date_id").isNotNull(), F.col(f"e.{f.name}")).otherwise(F.col(f"n.{f.name}")).alias(f.name)
            )
    return joined.select(*cols)


# ---- dimensions -------------------------------------------------------------------------


def unique_source_rows(src: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of a source list whose key is non-null and names one distinct row.

    Exact repeats count once. Rows with a null key, and every row of a key that names more
    than one distinct row, are quarantined with a reason.
    """
    picked = pick_version(src, [key], [], latest=False)
    good = picked.filter(F.col(key).isNotNull() & ~F.col(AMBIGUOUS)).drop(AMBIGUOUS)
    bad_keys = picked.filter(F.col(AMBIGUOUS) & F.col(key).isNotNull()).select(key)
    conflicting = src.join(bad_keys, key, "left_semi").distinct().withColumn("reason", F.lit("conflicting_rows"))
    null_keys = src.filter(F.col(key).isNull()).distinct().withColumn("reason", F.lit("null_key"))
    return good, conflicting.unionByName(null_keys)


def first_guest_versions(guest_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each guest's first version (earliest ``updated_at``); tied different rows quarantined."""
    picked = pick_version(guest_feed.select(*GUEST_COLUMNS), ["cust_id"], ["updated_at"], latest=False)
    good = picked.filter(~F.col(AMBIGUOUS)).drop(AMBIGUOUS)
    bad = picked.filter(F.col(AMBIGUOUS)).drop(AMBIGUOUS).withColumn("reason", F.lit("ambiguous_first_version"))
    return good, bad


def latest_guest_versions(guest_feed: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Each guest's latest version, merged with a held snapshot if given.

    Returns the merge state: all guests with an ``_ambiguous`` flag for keys whose latest
    rows differ. Keeping those keys as flagged rows makes merging in ordered batches, or
    merging twice, give the same table as merging the whole feed once.
    """
    rows = guest_feed.select(*GUEST_COLUMNS).withColumn(AMBIGUOUS, F.lit(False))
    if held is not None:
        rows = held.select(*GUEST_COLUMNS, AMBIGUOUS).unionByName(rows)
    return pick_version(rows, ["cust_id"], ["updated_at"], latest=True)


def capitalise_guest_names(guest_feed: DataFrame) -> DataFrame:
    """``full_name`` with only its first character upper-cased; other columns unchanged."""
    return guest_feed.withColumn("full_name", capitalise_first("full_name"))


def uppercase_hotel_names(hotel_list: DataFrame) -> DataFrame:
    """``hotel_name`` in full Unicode upper case; other columns unchanged."""
    return hotel_list.withColumn("hotel_name", F.upper("hotel_name"))


# ---- booking fact -----------------------------------------------------------------------


def tag_bookings(
    picked: DataFrame, src: HotelSources, keys: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Picked booking versions with a ``reason``: empty for a loadable booking.

    A booking fails when its winning rows differ (``_ambiguous``) or when a non-null
    customer, hotel, room or employee key matches no source row; the reason names every
    failure.
    """
    flagged, unknown = reference_flags(picked, src.reference_keys(), keys)
    reason = F.concat_ws(";", F.when(F.col(AMBIGUOUS), F.lit("ambiguous_version")), unknown)
    return flagged.withColumn("reason", reason).drop(*[c for c in flagged.columns if c.startswith("_known_")])


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantined); loaded rows keep every staged column and gain the date keys."""
    bad = F.col("reason") != ""
    clean = tagged.filter(~bad).drop("reason", AMBIGUOUS).withColumns(
        {"checkin_date_id": date_key("checkin_date"), "checkout_date_id": date_key("checkout_date")}
    )
    return clean, tagged.filter(bad).drop(AMBIGUOUS)


def resolve_bookings(
    picked: DataFrame, src: HotelSources, keys: dict[str, DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split picked booking versions into (loaded, quarantined)."""
    return split_tagged(tag_bookings(picked, src, keys))


def kept_bookings(
    src: HotelSources, latest: bool = False, keys: dict[str, DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Staged bookings resolved to one version per booking, split into (loaded, quarantined).

    ``latest=False`` keeps the first arrival (the insert-only fact), ``latest=True`` the
    latest version (corrections applied). Exact repeats count once.
    """
    picked = pick_version(src.booking_feed, ["booking_id"], ["loaded_at"], latest=latest)
    return resolve_bookings(picked, src, keys)


def first_bookings(src: HotelSources, *more: str, latest: bool = False) -> DataFrame:
    """Loadable first arrivals with the fact's columns and ``more`` staged ones, computed lazily.

    With ``latest``, each booking's latest version instead.
    """
    columns = [*FACT_REFERENCES, "checkin_date", "checkout_date", "total_nights", "total_amount", *more]
    picked = first_rows(src.booking_feed, "booking_id", "loaded_at", columns, latest=latest)
    return split_tagged(tag_bookings(picked, src))[0]


def booking_fact(src: HotelSources) -> DataFrame:
    """The insert-only booking fact (first arrival per booking), computed lazily."""
    return first_bookings(src).select(*FACT_COLUMNS)


# ---- loads ------------------------------------------------------------------------------


HOTEL_TABLES = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_hotel": DIM_HOTEL,
    "dim_room": DIM_ROOM,
    "dim_employee": DIM_EMPLOYEE,
    "fact_booking": FACT_BOOKING,
}


def hotel_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """The hotel warehouse under ``root`` (a fresh folder by default), tables created if absent."""
    root = root or new_run_dir(spark, "hotel_dw")
    database = "hotel_dw_" + hashlib.sha1(root.encode()).hexdigest()[:12]
    wh = Warehouse(spark, root, database)
    for name, schema in HOTEL_TABLES.items():
        wh.create_table(name, schema)
    return wh


def load_calendar(wh: Warehouse, days: DataFrame) -> DataFrame:
    """Upsert calendar rows into ``dim_date`` as a new snapshot; returns the new table."""
    return wh.write_snapshot("dim_date", upsert_calendar(wh.snapshot("dim_date", DIM_DATE), days))


def load_dimension(wh: Warehouse, table: str, rows: DataFrame, quarantined: DataFrame, key: str) -> DataFrame:
    """Quarantine bad rows, then append only keys the dimension does not hold."""
    wh.quarantine(table, quarantined, [key])
    wh.append_unseen(table, rows.select(*[f.name for f in HOTEL_TABLES[table].fields]), [key])
    return wh.table(table)


def load_guests(wh: Warehouse, src: HotelSources) -> DataFrame:
    good, bad = first_guest_versions(src.guest_feed)
    return load_dimension(wh, "dim_customers", good, bad.drop("updated_at"), "cust_id")


def load_source_list(wh: Warehouse, table: str, source: DataFrame, key: str) -> DataFrame:
    good, bad = unique_source_rows(source, key)
    return load_dimension(wh, table, good, bad, key)


def load_booking_fact(wh: Warehouse, src: HotelSources) -> DataFrame:
    """Check, quarantine and append the first arrival of every unseen booking.

    Bookings already in the fact or already quarantined are skipped, so a later version of a
    loaded booking never changes it and a rerun adds nothing.
    """
    # The version pick is the expensive step; it runs once and both outputs read its result.
    picked = pick_version(src.booking_feed, ["booking_id"], ["loaded_at"], latest=False)
    tagged = Materialiser(wh.spark, "booking_load")(tag_bookings(picked, src))
    clean, quarantined = split_tagged(tagged)
    wh.quarantine("fact_booking", quarantined, ["booking_id"])
    seen = wh.table("fact_booking__quarantine").select("booking_id")
    wh.append_unseen("fact_booking", clean.join(seen, "booking_id", "left_anti").select(*FACT_COLUMNS), ["booking_id"])
    return wh.table("fact_booking")


def load_hotel_warehouse(wh: Warehouse, src: HotelSources) -> DataFrame:
    """Calendar, the four dimensions, then the fact; returns ``(table_name, n_rows)``."""
    dim_date = load_calendar(wh, calendar(src.booking_feed))
    load_guests(wh, src)
    load_source_list(wh, "dim_hotel", src.hotel_list, "hotel_id")
    load_source_list(wh, "dim_room", src.room_list, "room_id")
    load_source_list(wh, "dim_employee", src.staff_list, "employee_id")
    load_booking_fact(wh, src)
    n_date = dim_date.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("dim_date").alias("table_name"), "n_rows")
    return n_date.unionByName(wh.counts(list(HOTEL_TABLES)))


def upsert_guests(wh: Warehouse, guest_feed: DataFrame) -> DataFrame:
    """Merge the feed into the guest snapshot; ambiguous keys stay flagged and hidden."""
    held = wh.snapshot("dim_customers_latest")
    state = latest_guest_versions(guest_feed, held)
    bad = state.filter(F.col(AMBIGUOUS)).drop(AMBIGUOUS).withColumn("reason", F.lit("ambiguous_latest_version"))
    wh.quarantine("dim_customers_latest", bad, ["cust_id"])
    return wh.write_snapshot("dim_customers_latest", state)


def upsert_booking_fact(wh: Warehouse, src: HotelSources) -> DataFrame:
    """Merge staged bookings so each booking holds its latest version; returns the new fact.

    The merge state (every staged column of each booking's latest version, ambiguous ones
    flagged) is kept as its own snapshot, so merging ordered batches one after another, or
    the same batch twice, gives the same fact as merging the whole feed once.
    """
    feed = src.booking_feed.withColumn(AMBIGUOUS, F.lit(False))
    held = wh.snapshot("booking_state")
    if held is not None:
        feed = held.unionByName(feed)
    state = wh.write_snapshot("booking_state", pick_version(feed, ["booking_id"], ["loaded_at"], latest=True))
    clean, quarantined = resolve_bookings(state, src)
    wh.quarantine("fact_booking_latest", quarantined, ["booking_id"])
    return wh.write_snapshot("fact_booking_latest", clean.select(*FACT_COLUMNS))


# ---- reports on the fact ----------------------------------------------------------------


def _revenue(name: str = "total_revenue") -> Column:
    return F.sum("total_amount").alias(name)


def with_hotels(fact: DataFrame, hotel_list: DataFrame) -> DataFrame:
    """Attach hotels. No hint: Spark broadcasts the list when its size estimate is under the
    broadcast threshold and sort-merge joins it beyond that (AQE re-checks at run time)."""
    return fact.join(hotel_list, "hotel_id")


def with_rooms(fact: DataFrame, room_list: DataFrame) -> DataFrame:
    """Attach rooms; the join strategy is Spark's size-based choice, as for hotels."""
    return fact.join(room_list, "room_id")


def with_calendar(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Attach the check-in day. The calendar holds one row per day of the booking span, a
    size bounded by the span rather than by the bookings, so it is broadcast."""
    return fact.join(F.broadcast(dim_date), fact["checkin_date_id"] == dim_date["date_id"])


def revenue_rollup_location(fact: DataFrame, hotel_list: DataFrame) -> DataFrame:
    """Revenue at hotel, city, country and grand-total level."""
    joined = with_hotels(fact.select("hotel_id", "total_amount"), hotel_list.select("hotel_id", "country", "city", "hotel_name"))
    return rollup(joined, ["country", "city", "hotel_name"], [_revenue()])


def revenue_cube_hotel_room(fact: DataFrame, hotel_list: DataFrame, room_list: DataFrame) -> DataFrame:
    joined = with_rooms(
        with_hotels(fact.select("hotel_id", "room_id", "total_amount"), hotel_list.select("hotel_id", "hotel_name")),
        room_list.select("room_id", "room_type"),
    )
    labels = {0: "hotel+room", 1: "hotel", 2: "room", 3: "ALL"}
    return labelled_cube(joined, ["hotel_name", "room_type"], [_revenue()], labels).select(
        "hotel_name", "room_type", "total_revenue", "grouping_level"
    )


def revenue_daily_drilldown(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    joined = with_calendar(fact.select("checkin_date_id", "total_amount"), dim_date)
    return joined.groupBy("year", "month", "day").agg(_revenue("daily_revenue"))


def revenue_rollup_calendar(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    joined = with_calendar(fact.select("checkin_date_id", "total_amount"), dim_date)
    return rollup(joined, ["year", "month", "day"], [_revenue("revenue"), F.count(F.lit(1)).alias("n_bookings")])


def revenue_slice_five_star(fact: DataFrame, hotel_list: DataFrame) -> DataFrame:
    five = hotel_list.filter(F.col("star_rating") == 5).select("hotel_id", "hotel_name")
    return with_hotels(fact.select("hotel_id", "total_amount"), five).groupBy("hotel_name").agg(_revenue())


def revenue_dice_month_room(
    fact: DataFrame, hotel_list: DataFrame, room_list: DataFrame, dim_date: DataFrame,
    year: int = 2024, month: int = 7, room_type: str = "Deluxe",
) -> DataFrame:
    days = dim_date.filter((F.col("year") == year) & (F.col("month") == month)).select("date_id")
    rooms = room_list.filter(F.col("room_type") == room_type).select("room_id", "room_type")
    joined = with_calendar(fact.select("checkin_date_id", "hotel_id", "room_id", "total_amount"), days)
    joined = with_hotels(with_rooms(joined, rooms), hotel_list.select("hotel_id", "city"))
    return joined.groupBy("city", "room_type").agg(_revenue())


def booking_channel_counts(kept: DataFrame) -> DataFrame:
    """Bookings per staged channel value, exactly as staged, with their share.

    The share's denominator is a window over the aggregated result, which holds one row per
    distinct channel spelling, so its single partition stays small.
    """
    counts = kept.groupBy("channel").agg(F.count(F.lit(1)).alias("n_bookings"))
    return counts.withColumn("share", F.col("n_bookings") / F.sum("n_bookings").over(Window.partitionBy()))


def weekend_revenue_split(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    joined = with_calendar(fact.select("checkin_date_id", "total_amount", "total_nights"), dim_date.select("date_id", "is_weekend"))
    return joined.groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("n_bookings"), _revenue(), F.avg(F.col("total_nights").cast("double")).alias("avg_nights")
    )


def daily_occupancy(stays: DataFrame, hotel_list: DataFrame, days: DataFrame) -> DataFrame:
    """Arrivals and bookings in house per hotel and calendar day; 0 where there are none.

    Each stay adds one on its first night and takes one away on its check-out day. Changes
    before the first calendar day count on that day. They are summed per hotel and day before
    the running total, so a window holds one hotel's days, however many bookings it has.
    """
    span = days.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    nights = F.col("checkout_date") > F.col("checkin_date")
    change = F.struct("checkin_date", F.lit(1).alias("arrivals"), F.when(nights, 1).otherwise(0).alias("change"))
    leave = F.struct(F.col("checkout_date").alias("checkin_date"), F.lit(0).alias("arrivals"), F.lit(-1).alias("change"))
    each = stays.select("hotel_id", F.explode(F.when(nights, F.array(change, leave)).otherwise(F.array(change))).alias("c"))
    changes = (
        with_scalars(each.select("hotel_id", "c.*"), span)
        .filter("checkin_date <= hi")
        .groupBy("hotel_id", F.greatest("checkin_date", "lo").alias("full_date"))
        .agg(
            F.sum(F.when(F.col("checkin_date") >= F.col("lo"), F.col("arrivals")).otherwise(0)).alias("arrivals"),
            F.sum("change").alias("change"),
        )
    )
    hotels = with_scalars(hotel_list.select("hotel_id").distinct(), span)
    grid = hotels.select("hotel_id", F.explode(F.sequence("lo", "hi")).alias("full_date")).join(F.broadcast(days), "full_date")
    so_far = Window.partitionBy("hotel_id").orderBy("full_date")
    return grid.join(changes, ["hotel_id", "full_date"], "left").select(
        "hotel_id", "date_id", "weekday_name", "is_weekend",
        F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"),
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("long").alias("in_house"),
    )


def guest_history(guest_feed: DataFrame) -> DataFrame:
    """Each guest's countries over time: ``(cust_id, country, valid_from, valid_to, first)``.

    A version holds from ``valid_from`` until before ``valid_to`` (null: still). The country is
    null where versions that start together disagree.
    """
    known = F.count("country")
    one = (known == F.count(F.lit(1))) & (F.min("country") == F.max("country"))
    versions = guest_feed.groupBy("cust_id", F.col("updated_at").alias("valid_from")).agg(
        F.when(one, F.min("country")).alias("country")
    )
    by_time = Window.partitionBy("cust_id").orderBy("valid_from")
    return versions.select(
        "cust_id", "country", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"),
        F.lag("valid_from").over(by_time).isNull().alias("first"),
    )


def revenue_by_country_then(bookings: DataFrame, history: DataFrame) -> DataFrame:
    """Bookings and revenue by the country the guest had when the booking arrived.

    A booking older than the guest's first version takes that version's country. Bookings
    without a guest are summed apart, so they never meet in one task of the join.
    """
    sums = [F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")]
    b, h = bookings.filter("customer_id IS NOT NULL"), history
    in_force = (b["customer_id"] == h["cust_id"]) & (h["first"] | (h["valid_from"] <= b["loaded_at"])) & (
        h["valid_to"].isNull() | (b["loaded_at"] < h["valid_to"])
    )
    known = b.join(h, in_force).groupBy("country").agg(*sums)
    nobody = bookings.filter("customer_id IS NULL").groupBy(F.lit(None).cast("string").alias("country")).agg(*sums)
    return known.unionByName(nobody).groupBy("country").agg(
        F.sum("n").alias("n_bookings"), F.sum("amount").cast("decimal(20,2)").alias("revenue")
    )


def load_log(src: HotelSources) -> DataFrame:
    """What became of all staged booking rows, per day on which they reached staging.

    Of rows equal in all columns one is judged, the others are repeats. A judged row is later
    if its booking arrived before; else the booking fact holds it, or it was quarantined.
    """
    feed = src.booking_feed
    others = [c for c in feed.columns if c not in ("booking_id", "loaded_at")]
    keys = [F.first(c).alias(c) for c in FACT_REFERENCES]
    judged = feed.groupBy("booking_id", "loaded_at", row_digest(*others).alias("_row")).agg(
        F.count(F.lit(1)).alias("staged"), *keys
    )
    arrivals = judged.groupBy("booking_id", "loaded_at").agg(
        F.sum("staged").alias("staged"), F.count(F.lit(1)).alias("judged"), *keys
    )
    firsts = arrivals.groupBy("booking_id").agg(
        F.min("loaded_at").alias("loaded_at"), *[F.min_by(c, "loaded_at").alias(c) for c in ["judged", *FACT_REFERENCES]]
    )
    tagged = tag_bookings(firsts.withColumn(AMBIGUOUS, F.col("judged") > 1), src)
    day, none = F.to_date("loaded_at").alias("load_date"), F.lit(0).cast("long")
    rows = arrivals.select(day, "staged", "judged", none.alias("first"), none.alias("loaded")).unionByName(
        tagged.select(
            day, none.alias("staged"), none.alias("judged"), F.col("judged").alias("first"),
            (F.col("reason") == "").cast("long").alias("loaded"),
        )
    )
    return rows.groupBy("load_date").agg(
        F.sum("staged").alias("n_staged"),
        F.sum("loaded").alias("n_loaded"),
        F.sum(F.col("first") - F.col("loaded")).alias("n_quarantined"),
        F.sum(F.col("judged") - F.col("first")).alias("n_later"),
        F.sum(F.col("staged") - F.col("judged")).alias("n_repeated"),
    )


def revenue_restatement(first: DataFrame, corrected: DataFrame) -> DataFrame:
    """Revenue per month of check-in in two versions of the booking fact, and how many bookings differ.

    A booking missing in one version, or without an amount, adds 0 there; one that moved to
    another month may count as changed in both.
    """
    def amounts(fact: DataFrame, **shares: int) -> DataFrame:
        amount = F.coalesce("total_amount", F.lit(0)).cast("decimal(12,2)")
        return fact.filter("checkin_date IS NOT NULL").select(
            "booking_id", F.year("checkin_date").alias("year"), F.month("checkin_date").alias("month"),
            *[(amount * share).cast("decimal(12,2)").alias(name) for name, share in shares.items()],
        )

    both = amounts(first, before=1, after=0).unionByName(amounts(corrected, before=0, after=1))
    bookings = both.groupBy("booking_id", "year", "month").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    months = bookings.groupBy("year", "month").agg(
        F.sum("before").cast("decimal(20,2)").alias("first_revenue"),
        F.sum("after").cast("decimal(20,2)").alias("corrected_revenue"),
        F.count_if(F.col("before") != F.col("after")).alias("n_changed"),
    )
    change = (F.col("corrected_revenue") - F.col("first_revenue")).cast("decimal(20,2)").alias("change")
    return months.select("year", "month", "first_revenue", "corrected_revenue", change, "n_changed")
