"""Daily station readings: hottest readings, wettest stations, monthly means."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXACT_MM = "decimal(38,9)"


def hottest_days(weather: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hottest readings (date, temperature); null temperatures come last and
    ties are broken by date, then station. Planned as a top-k per partition."""
    return (weather.orderBy(F.desc_nulls_last("temperature"), F.asc("date"), F.asc("station_id"))
            .limit(k).select("date", "temperature"))


def _year_range(year: int) -> F.Column:
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    return (F.col("date") >= start) & (F.col("date") < end)


def _precipitation_sum() -> F.Column:
    return F.sum(F.col("precipitation").cast(EXACT_MM)).cast("double").alias("total_precipitation")


def wettest_station(weather: DataFrame, year: int = 2023, k: int = 1) -> DataFrame:
    """The ``k`` stations with the largest precipitation total in ``year``.

    The year is a half-open date range, pushed to the scan; totals are exact decimals,
    all-null totals rank last and ties go to the smaller station_id.
    """
    return (weather.filter(_year_range(year)).groupBy("station_id").agg(_precipitation_sum())
            .orderBy(F.desc_nulls_last("total_precipitation"), F.asc("station_id")).limit(k))


def wettest_station_per_year(weather: DataFrame) -> DataFrame:
    """For each year with readings, its wettest station by the rules of
    ``wettest_station``. Totals are per (year, station), then one ``min`` over
    (all-null flag, -total, station) per year picks the winner without a window sort."""
    totals = (weather.groupBy(F.year("date").alias("year"), "station_id")
              .agg(_precipitation_sum()))
    rank_key = F.struct(
        F.col("total_precipitation").isNull().alias("missing"),
        F.coalesce(-F.col("total_precipitation"), F.lit(0.0)).alias("neg"),
        F.col("station_id").alias("station_id"),
        F.col("total_precipitation").alias("total"))
    best = totals.groupBy("year").agg(F.min(rank_key).alias("b"))
    return best.select("year", F.col("b.station_id").alias("station_id"),
                       F.col("b.total").alias("total_precipitation"))


def monthly_avg_temperature(weather: DataFrame) -> DataFrame:
    """Mean temperature per calendar month, pooled over years and stations. The mean is
    taken over exact decimals, so it does not depend on how rows are partitioned."""
    return (weather.groupBy(F.month("date").alias("month"))
            .agg(F.avg(F.col("temperature").cast(EXACT_MM)).cast("double").alias("avg_temperature"))
            .orderBy("month"))


def weather_report(weather: DataFrame, year: int = 2023) -> dict[str, DataFrame]:
    """The three weather results, by name."""
    return {
        "hottest_days": hottest_days(weather, 5),
        "wettest_station": wettest_station(weather, year, 1),
        "monthly_avg_temperature": monthly_avg_temperature(weather),
    }


def heat_waves(readings: DataFrame, threshold: float = 25, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive dates on which a station's highest reading
    reaches ``threshold``. A date without a reading ends a run."""
    hot = (readings.groupBy("station_id", "date").agg(F.max("temperature").alias("highest"))
           .filter(F.col("highest") >= threshold))
    # Dates of one run differ from their place in the station's order by the same amount.
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("date"))
    return (hot.withColumn("run", F.date_sub("date", place)).groupBy("station_id", "run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("days"), F.max("highest").alias("max_temperature"))
            .filter(F.col("days") >= min_days).drop("run"))


def weather_gap_fill(readings: DataFrame) -> DataFrame:
    """One temperature per station and calendar date, from its first to its last date with a reading.

    It is the mean of the date's readings. On dates without one, ``filled`` is true and the temperature lies
    on the straight line between the nearest dates that have one. Readings that are null or not finite
    take no part. Only dates with readings are put in order; the days between are made from them."""
    usable = F.col("temperature").isNotNull() & (F.abs("temperature") < float("inf"))
    daily = readings.filter(usable).groupBy("station_id", "date").agg(F.avg("temperature").alias("temperature"))
    order = Window.partitionBy("station_id").orderBy("date")
    spans = daily.select("*", F.lead("date").over(order).alias("next_date"), F.lead("temperature").over(order).alias("next"))
    days = F.datediff(F.coalesce("next_date", F.date_add("date", 1)), "date")
    made = spans.withColumn("days", days).select("*", F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("day"))
    line = (F.col("temperature") * (F.col("days") - F.col("day")) + F.col("next") * F.col("day")) / F.col("days")
    return made.select("station_id", F.date_add("date", F.col("day")).alias("date"),
                       F.round(F.when(F.col("day") == 0, F.col("temperature")).otherwise(line), 6).alias("temperature"),
                       (F.col("day") > 0).alias("filled"))
