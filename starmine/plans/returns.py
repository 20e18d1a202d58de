"""Which guests come back: learned from one quarter's guests, forecast for those of the next.

A guest of a quarter checks in during it, and returns by checking in during the following one
too. Naive Bayes sees how often they came and the room type and stars of their last stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmine.operators.bayes import class_priors, likelihoods, nb_predict
from starmine.plans import hotel as H
from starmine.plans.hotel_jobs import kept_bookings_sql

FEATURES = ["n_bookings", "room_type", "star_rating"]
CLASSES = ["No", "Yes"]  # the order breaks ties


def quarterly_guests(bookings: DataFrame, hotel_list: DataFrame, room_list: DataFrame) -> DataFrame:
    """``(cust_id, quarter, returned)`` and the features, one row per guest and quarter with a check-in.

    The last stay is the one with the latest check-in, then the highest booking id.
    """
    last = F.max_by(F.struct("hotel_id", "room_id"), F.struct("checkin_date", "booking_id"))
    visits = (
        bookings.filter("customer_id IS NOT NULL")
        .groupBy(F.col("customer_id").alias("cust_id"), F.trunc("checkin_date", "quarter").alias("quarter"))
        .agg(F.count(F.lit(1)).alias("n_bookings"), last.alias("last"))
    )
    following = F.lead("quarter").over(Window.partitionBy("cust_id").orderBy("quarter"))
    returned = F.when(following == F.add_months("quarter", 3), F.lit("Yes")).otherwise(F.lit("No"))
    return (
        visits.select("cust_id", "quarter", "n_bookings", "last.*", returned.alias("returned"))
        .join(hotel_list.select("hotel_id", "star_rating"), "hotel_id", "left")
        .join(room_list.select("room_id", "room_type"), "room_id", "left")
        .select("cust_id", "quarter", "returned", *FEATURES)
    )


def guest_return_forecast(spark: SparkSession, data_dir: str, quarter: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Learn from the guests of ``quarter`` (its first day) and forecast those of the next one."""
    src = H.HotelSources.read(spark, data_dir)
    learn, forecast, end = (F.add_months(F.lit(quarter), n) for n in (0, 3, 9))
    bookings = H.first_bookings(src).filter((F.col("checkin_date") >= learn) & (F.col("checkin_date") < end))
    guests = quarterly_guests(bookings, src.hotel_list, src.room_list).checkpoint()
    known = guests.filter(F.col("quarter") == learn)
    model = class_priors(known, "returned"), likelihoods(known, FEATURES, "returned")
    scored = nb_predict(guests.filter(F.col("quarter") == forecast), FEATURES, "returned", *model, CLASSES)
    return scored.select("cust_id", "score_no", "score_yes", "predicted", F.col("returned").alias("actual"))


GUEST_RETURN_FORECAST_SQL = kept_bookings_sql() + """,
visits AS (
  SELECT k.booking_id, k.customer_id AS cust_id, k.checkin_date, CAST(date_trunc('quarter', k.checkin_date) AS DATE) AS q,
         r.room_type, CAST(h.star_rating AS VARCHAR) AS star_rating
  FROM kept k LEFT JOIN hotel_list h ON h.hotel_id = k.hotel_id LEFT JOIN room_list r ON r.room_id = k.room_id
  WHERE k.customer_id IS NOT NULL
),
guests AS (
  SELECT cust_id, q, CAST(count(*) OVER (PARTITION BY cust_id, q) AS VARCHAR) AS n_bookings, room_type, star_rating,
         CASE WHEN (cust_id, CAST(q + INTERVAL 3 MONTH AS DATE)) IN (SELECT (cust_id, q) FROM visits)
              THEN 'Yes' ELSE 'No' END AS returned
  FROM visits QUALIFY row_number() OVER (PARTITION BY cust_id, q ORDER BY checkin_date DESC, booking_id DESC) = 1
),
train AS (SELECT * FROM guests WHERE q = DATE '2024-04-01'),
classes AS (SELECT returned, count(*) AS n, count(*) / (SELECT count(*) FROM train) AS prior FROM train GROUP BY returned),
cells AS (
  SELECT 'n_bookings' AS f, n_bookings AS v, returned, count(*) AS n FROM train GROUP BY ALL
  UNION ALL SELECT 'room_type', room_type, returned, count(*) FROM train GROUP BY ALL
  UNION ALL SELECT 'star_rating', star_rating, returned, count(*) FROM train GROUP BY ALL
),
asked AS (
  SELECT cust_id, returned AS actual, unnest(['n_bookings', 'room_type', 'star_rating']) AS f,
         unnest([n_bookings, room_type, star_rating]) AS v
  FROM guests WHERE q = DATE '2024-07-01'
),
scores AS (
  SELECT a.cust_id, a.actual, c.returned, ln(c.prior) + sum(ln(coalesce(l.n / c.n, 1e-6))) AS score
  FROM asked a CROSS JOIN classes c
  LEFT JOIN cells l ON l.f = a.f AND l.v IS NOT DISTINCT FROM a.v AND l.returned = c.returned
  GROUP BY a.cust_id, a.actual, c.returned, c.prior
),
wide AS (
  SELECT cust_id, actual, max(score) FILTER (WHERE returned = 'No') AS score_no,
         max(score) FILTER (WHERE returned = 'Yes') AS score_yes
  FROM scores GROUP BY cust_id, actual
)
SELECT cust_id, score_no, score_yes,
       CASE WHEN score_yes IS NOT NULL AND (score_no IS NULL OR score_yes > score_no + 1e-12) THEN 'Yes' ELSE 'No' END AS predicted,
       actual
FROM wide
"""
