"""Mining jobs on stay baskets: the extras bought during a stay.

``stay_baskets`` holds one comma-separated item line per stay. A basket is the line's
distinct items with surrounding white space removed and empty pieces dropped; case matters.
Empty baskets count in N, the number of baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmine.operators.association import (
    association_rules,
    frequent_itemsets,
    frequent_pairs_by_group,
    itemset_support,
    recommend,
)
from starmine.operators.sketches import heavy_hitters
from starmine.plans import hotel as H
from starmine.sources.tables import read_table
from starmine.plans.hotel_jobs import kept_bookings_sql
from starmine.sources.text import parse_baskets, read_baskets

# Itemsets whose support the support report states, one list per itemset.
REPORTED_ITEMSETS = [
    ["breakfast"],
    ["massage", "spa"],
    ["massage", "sauna", "spa"],
    ["breakfast", "dinner"],
    ["ski pass", "valet"],
    ["Breakfast"],
    ["caviar"],
]


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_baskets(read_table(spark, data_dir, "stay_baskets"))


def basket_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per basket: its distinct items sorted by code point."""
    return baskets(spark, data_dir)


def basket_itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemset_support(baskets(spark, data_dir), REPORTED_ITEMSETS)


def frequent_amenity_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets of any size contained in at least 5% of all baskets."""
    return frequent_itemsets(baskets(spark, data_dir), 1, 20)[0]


def amenity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules with confidence at least 0.6 from the 5%-frequent itemsets."""
    freq, n = frequent_itemsets(baskets(spark, data_dir), 1, 20)
    return association_rules(freq.checkpoint(), n, 3, 5)


def amenity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amenity each stay has not bought that the association rules suggest most strongly."""
    return recommend(baskets(spark, data_dir), amenity_rules(spark, data_dir).checkpoint())


def hotel_amenity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of amenities in at least 5% of a hotel's baskets, baskets linked by booking."""
    fact = H.booking_fact(H.HotelSources.read(spark, data_dir)).select("booking_id", "hotel_id")
    linked = read_table(spark, data_dir, "stay_baskets").join(fact, "booking_id")
    return frequent_pairs_by_group(parse_baskets(linked.select("basket_id", "hotel_id", "items")), "hotel_id", 1, 20)


def amenity_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items in about 5% or more of the baskets, estimated with bounded memory in one pass."""
    return heavy_hitters(baskets(spark, data_dir), share=0.05, slack=0.01)


# ---- the same results in SQL ------------------------------------------------------------

BASKETS_CTE_SQL = r"""
WITH b AS (
  SELECT basket_id,
         list_sort(list_distinct(list_filter(
           list_transform(string_split(coalesce(items, ''), ','),
                          lambda x: regexp_replace(x, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')),
           lambda x: x <> ''))) AS items
  FROM stay_baskets
)"""

BASKET_READ_SQL = BASKETS_CTE_SQL + "\nSELECT basket_id, items FROM b"

BASKET_ITEMSET_SUPPORT_SQL = BASKETS_CTE_SQL + ",\nq AS (SELECT * FROM (VALUES " + ", ".join(
    "([" + ", ".join("'" + i + "'" for i in sorted(s)) + "])" for s in REPORTED_ITEMSETS
) + """) v(items))
SELECT q.items, count(b.basket_id) AS n_baskets, count(b.basket_id) / (SELECT count(*) FROM b) AS support
FROM q LEFT JOIN b ON list_has_all(b.items, q.items)
GROUP BY q.items
"""


def _frequent_levels_sql(levels: int) -> str:
    """Frequent itemsets level by level up to ``levels`` items, Apriori style."""
    parts = [BASKETS_CTE_SQL + """,
n AS (SELECT count(*) AS n FROM b),
l1 AS (
  SELECT [item] AS items, count(*) AS n_baskets FROM (SELECT DISTINCT basket_id, unnest(items) AS item FROM b) x
  GROUP BY item HAVING count(*) * 20 >= (SELECT n FROM n)
)"""]
    for k in range(2, levels + 1):
        parts.append(f""",
c{k} AS (
  SELECT DISTINCT list_append(p.items, s.items[1]) AS items
  FROM l{k - 1} p JOIN l1 s ON s.items[1] > p.items[{k - 1}]
),
l{k} AS (
  SELECT c.items, count(*) AS n_baskets FROM c{k} c JOIN b ON list_has_all(b.items, c.items)
  GROUP BY c.items HAVING count(*) * 20 >= (SELECT n FROM n)
)""")
    parts.append(",\nfreq AS (" + " UNION ALL ".join(f"SELECT * FROM l{k}" for k in range(1, levels + 1)) + ")")
    return "".join(parts)


FREQUENT_LEVELS = 6

FREQUENT_AMENITY_SETS_SQL = _frequent_levels_sql(FREQUENT_LEVELS) + """
SELECT items, n_baskets, n_baskets / (SELECT n FROM n) AS support FROM freq
"""

AMENITY_RULES_SQL = _frequent_levels_sql(FREQUENT_LEVELS) + """,
splits AS (
  SELECT z.items AS z, z.n_baskets AS n_z, x.items AS antecedent, x.n_baskets AS n_x,
         list_filter(z.items, lambda i: NOT list_contains(x.items, i)) AS consequent
  FROM freq z JOIN freq x ON len(x.items) < len(z.items) AND list_has_all(z.items, x.items)
  WHERE len(z.items) >= 2
)
SELECT antecedent, consequent, n_z / (SELECT n FROM n) AS support, n_z / n_x AS confidence
FROM splits WHERE n_z * 5 >= n_x * 3
"""

HOTEL_AMENITY_PAIRS_SQL_TEMPLATE = """,
hb AS (SELECT f.hotel_id, b.basket_id, b.items FROM b JOIN stay_baskets s ON s.basket_id = b.basket_id
       JOIN fact f ON f.booking_id = s.booking_id),
nh AS (SELECT hotel_id, count(*) AS n_h FROM hb GROUP BY hotel_id),
pairs AS (
  SELECT hotel_id, basket_id, a.item AS item_a, c.item AS item_b
  FROM (SELECT hotel_id, basket_id, unnest(items) AS item FROM hb) a
  JOIN (SELECT basket_id AS bid, unnest(items) AS item FROM hb) c ON a.basket_id = c.bid AND a.item < c.item
)
SELECT p.hotel_id, item_a, item_b, count(*) AS n_baskets, count(*) / any_value(n_h) AS support
FROM pairs p JOIN nh ON p.hotel_id = nh.hotel_id
GROUP BY p.hotel_id, item_a, item_b
HAVING count(*) * 20 >= any_value(n_h)
"""

HOTEL_AMENITY_PAIRS_SQL = kept_bookings_sql() + ",\n" + BASKETS_CTE_SQL.replace("WITH b AS", "b AS", 1) + HOTEL_AMENITY_PAIRS_SQL_TEMPLATE

AMENITY_RECOMMENDATIONS_SQL = BASKETS_CTE_SQL + f""",
offers AS (SELECT antecedent, unnest(consequent) AS item, confidence FROM ({AMENITY_RULES_SQL}) r),
scores AS (
  SELECT b.basket_id, o.item, max(o.confidence) AS confidence
  FROM b JOIN offers o ON list_has_all(b.items, o.antecedent) AND NOT list_contains(b.items, o.item)
  GROUP BY b.basket_id, o.item
),
tied AS (
  SELECT *, max(confidence) OVER (PARTITION BY basket_id) AS top FROM scores
)
SELECT basket_id, min(item) AS item, arg_min(confidence, item) AS confidence
FROM tied WHERE confidence >= top - 1e-12 GROUP BY basket_id
"""
