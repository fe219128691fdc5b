"""Entry points for the weather queries and the weather report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import weather as ops
from quarry.plans.outputs import row_counts, write_outputs
from quarry.session import fresh_path
from quarry.sources.tables import read_table


def _weather(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_readings")


def hottest_days(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return ops.hottest_days(_weather(spark, root), k)


def wettest_station(spark: SparkSession, root: str, year: int = 2023, k: int = 1) -> DataFrame:
    return ops.wettest_station(_weather(spark, root), year, k)


def wettest_station_per_year(spark: SparkSession, root: str) -> DataFrame:
    return ops.wettest_station_per_year(_weather(spark, root))


def monthly_avg_temperature(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_avg_temperature(_weather(spark, root))


def weather_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The weather job: writes the hottest readings, the wettest station of 2023 and the
    monthly means as named outputs; returns their row counts and the number of readings."""
    weather = _weather(spark, root)
    paths = write_outputs(ops.weather_report(weather, 2023), fresh_path(spark, "weather_report"))
    readings = weather.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("readings").alias("result"), "row_count")
    return readings.unionByName(row_counts(spark, paths))


HOTTEST_DAYS_SQL = """
SELECT date, temperature FROM weather_readings
ORDER BY temperature DESC NULLS LAST, date, station_id LIMIT 5"""
WETTEST_STATION_SQL = """
SELECT station_id, CAST(sum(CAST(precipitation AS DECIMAL(38,9))) AS DOUBLE) AS total_precipitation
FROM weather_readings WHERE date >= DATE '2023-01-01' AND date < DATE '2024-01-01'
GROUP BY station_id ORDER BY total_precipitation DESC NULLS LAST, station_id LIMIT 1"""
WETTEST_STATION_PER_YEAR_SQL = """
SELECT year, station_id, total_precipitation FROM (
  SELECT *, row_number() OVER (PARTITION BY year
           ORDER BY total_precipitation DESC NULLS LAST, station_id) AS rn
  FROM (SELECT CAST(year(date) AS INTEGER) AS year, station_id,
               CAST(sum(CAST(precipitation AS DECIMAL(38,9))) AS DOUBLE) AS total_precipitation
        FROM weather_readings GROUP BY 1, 2))
WHERE rn = 1"""
MONTHLY_AVG_TEMPERATURE_SQL = """
SELECT CAST(month(date) AS INTEGER) AS month, avg(temperature) AS avg_temperature
FROM weather_readings GROUP BY 1 ORDER BY 1"""
WEATHER_REPORT_JOB_SQL = f"""
SELECT 'readings' AS result, count(*) AS row_count FROM weather_readings
UNION ALL SELECT 'hottest_days', count(*) FROM ({HOTTEST_DAYS_SQL})
UNION ALL SELECT 'wettest_station', count(*) FROM ({WETTEST_STATION_SQL})
UNION ALL SELECT 'monthly_avg_temperature', count(*) FROM ({MONTHLY_AVG_TEMPERATURE_SQL})"""


def heat_waves(spark: SparkSession, root: str) -> DataFrame:
    """Heat waves of every station: three days or more with 25 degrees or more."""
    return ops.heat_waves(read_table(spark, root, "weather_readings"))


HEAT_WAVES_SQL = """
WITH hot AS (SELECT station_id, date, max(temperature) AS highest FROM weather_readings
  GROUP BY station_id, date HAVING max(temperature) >= 25),
runs AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS run FROM hot)
SELECT station_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days,
  max(highest) AS max_temperature
FROM runs GROUP BY station_id, run HAVING count(*) >= 3"""


def weather_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    return ops.weather_gap_fill(_weather(spark, root))


WEATHER_GAP_FILL_SQL = """
WITH daily AS (SELECT station_id, date, avg(temperature) AS t FROM weather_readings WHERE isfinite(temperature) GROUP BY ALL),
spans AS (SELECT *, lead(t) OVER w AS next_t, coalesce(lead(date) OVER w - date, 1) AS days FROM daily
  WINDOW w AS (PARTITION BY station_id ORDER BY date)),
made AS (SELECT *, unnest(range(days)) AS day FROM spans)
SELECT station_id, CAST(date + CAST(day AS INTEGER) AS DATE) AS date,
  round(CASE WHEN day = 0 THEN t ELSE (t * (days - day) + next_t * day) / days END, 6) AS temperature, day > 0 AS filled
FROM made"""
