"""Timestamp helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_wall_clock(spark: SparkSession, ts: Column | str) -> Column:
    """The timestamp shifted so that date functions, which read it in the
    session time zone, see its UTC date and time."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_utc_timestamp(col, spark.conf.get("spark.sql.session.timeZone"))


def utc_month(spark: SparkSession, ts: Column | str) -> Column:
    """'YYYY-MM' of the timestamp in UTC."""
    return F.date_format(utc_wall_clock(spark, ts), "yyyy-MM")


def utc_date(spark: SparkSession, ts: Column | str) -> Column:
    """Calendar date of the timestamp in UTC."""
    return F.to_date(utc_wall_clock(spark, ts))
