"""A profile of both warehouses: every column of every table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmine.plans import college as C
from starmine.plans import hotel as H

COLLEGE_TABLES = ["dim_student", "dim_course", "dim_time", "fact_enrollment"]


def warehouse_column_profile(
    spark: SparkSession, data_dir: str, hotel_dir: str | None = None, college_dir: str | None = None
) -> DataFrame:
    """Load the hotel and the college warehouse, then profile their ten typed catalog tables."""
    hotel = H.hotel_warehouse(spark, hotel_dir)
    H.load_hotel_warehouse(hotel, H.HotelSources.read(spark, data_dir))
    college = C.college_warehouse(spark, college_dir)
    C.load_college_warehouse(college, C.CollegeSources.read(spark, data_dir))
    return hotel.profile(["dim_date", *H.HOTEL_TABLES]).unionByName(college.profile(COLLEGE_TABLES))
