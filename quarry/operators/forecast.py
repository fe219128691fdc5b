"""Demand forecast per product from its past sales.

Dates are counted back from the latest one in periods of four weeks. A forecast is the mean of past
periods, in which older ones may count less. How much less is what would have forecast recent periods
best, over all products.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

PERIOD = 28  # days that a forecast covers
FADING = (1.0, 0.9, 0.8, 0.7, 0.5, 0.3)  # what a period counts against the one after it
TRIALS = 6  # recent periods on which these are compared


def _weights(days: int, skip: int, fading: float) -> list[float]:
    """What each period, the newest first, adds to a forecast that doesn't know the first ``skip`` ones.
    The oldest period may have fewer days."""
    lengths = [min(PERIOD, days - start) for start in range(0, days, PERIOD)]
    raw = [0.0 if age < skip else fading ** (age - skip) for age in range(len(lengths))]
    known = sum(w * length for w, length in zip(raw, lengths))
    return [PERIOD * w / known if known else 0.0 for w in raw]


def demand_forecast(sales: DataFrame, product: str) -> DataFrame:
    """Per product the quantity sold in the latest period (``actual_quantity``), its forecast from the
    sales before it (``tested_quantity``), the quantity of the period before, which is the plainest
    forecast (``repeated_quantity``), and the forecast for the period to come (``next_quantity``).

    Sales without a product, quantity or date take no part; returns count negatively."""
    known = sales.dropna(subset=[product, "quantity", "date"])
    first, latest = known.agg(F.min("date"), F.max("date")).first()
    days = (latest - first).days + 1 if latest else 1
    age = F.floor(F.datediff(F.lit(latest), "date") / PERIOD).cast("int")
    sold = materialize(known.groupBy(product, age.alias("age")).agg(F.sum("quantity").alias("sold")))

    def forecast(skip: int, fading: float) -> Column:
        weights = F.array(*map(F.lit, _weights(days, skip, fading)))
        return F.greatest(F.sum(F.col("sold") * F.get(weights, "age")), F.lit(0.0))

    actual = lambda age: F.sum(F.when(F.col("age") == age, F.col("sold")).otherwise(0))
    ages = range(min(TRIALS + 1, math.ceil(days / PERIOD) - 1))
    trials = sold.groupBy(product).agg(*(F.pow(forecast(a + 1, f) - actual(a), F.lit(2)).alias(f"{i}_{a}")
                                         for i, f in enumerate(FADING) for a in ages), F.lit(0).alias("none"))
    errors = trials.agg(*(F.sum(F.col(c)).alias(c) for c in trials.columns[1:])).first().asDict()

    def best(skip: int) -> float:
        """The fading that served best in the trials before the first ``skip`` periods."""
        tried = [a for a in ages if skip <= a < skip + TRIALS]
        return FADING[min(range(len(FADING)), key=lambda i: sum(errors[f"{i}_{a}"] or 0 for a in tried))]

    return sold.groupBy(product).agg(
        actual(0).alias("actual_quantity"), forecast(1, best(1)).alias("tested_quantity"),
        actual(1).alias("repeated_quantity"), forecast(0, best(0)).alias("next_quantity"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """(forecast, mean_squared_error) over all products, for the forecast and the repeated period."""
    error = lambda c: F.avg(F.pow(F.col(c) - F.col("actual_quantity"), F.lit(2)))
    return forecasts.agg(error("tested_quantity").alias("tested"), error("repeated_quantity").alias("repeated")).select(
        F.inline(F.array(*(F.struct(F.lit(c).alias("forecast"), F.col(c).alias("mean_squared_error"))
                           for c in ("tested", "repeated")))))
