"""Forecasts of daily counts from their level and their week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weekly_forecast(daily: DataFrame, key: str, first_day: date, from_day: date, days: int = 28) -> DataFrame:
    """``key``, day, forecast and n for ``days`` days from ``from_day`` on.

    ``daily`` has ``key``, day and n, one row for each day with any count;
    other days since ``first_day`` count as 0.  Keys without an earlier day
    are left out.

    A forecast is the key's mean plus its weekday's usual departure from it.
    The seven departures are shrunk together (James and Stein's rule) as far as
    the ordinary scatter between weeks explains them, so a key without a weekly
    pattern gets its plain mean and a strictly weekly one is repeated exactly.
    One aggregation holds all that a key needs."""
    length = (from_day - first_day).days
    weeks = [(length - 1 - (w - first_day.weekday()) % 7) // 7 + 1 for w in range(7)]  # how often each weekday came
    length = max(length, 1)
    past, count = F.col("day") < F.lit(from_day), F.col("n").cast("double")
    asked = F.col("day").between(F.lit(from_day), F.lit(from_day + timedelta(days - 1)))
    sums = daily.where("day is not null").groupBy(key).agg(
        F.array(*[F.coalesce(F.sum(F.when(past & (F.weekday("day") == w), count)), F.lit(0.0)) for w in range(7)]).alias("sums"),
        F.sum(F.when(past, count * count)).alias("squares"),
        F.map_from_entries(F.collect_list(F.when(asked, F.struct("day", "n")))).alias("real")).where("squares is not null")

    total = F.aggregate("sums", F.lit(0.0), lambda a, x: a + x)
    # Squares explained by the mean, and by the seven weekdays' own means.
    by_week = sum((F.col("sums")[w] * F.col("sums")[w] / weeks[w] for w in range(7) if weeks[w]), F.lit(0.0))
    between = by_week - total * total / length
    scatter = (F.col("squares") - by_week) / max(length - 7, 1)
    weight = F.when(between > 1e-9 * F.col("squares"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - 4 * scatter / between))).otherwise(0.0) if length > 14 else F.lit(0.0)
    fitted = sums.select(key, "sums", "real", (total / length).alias("mean"), weight.alias("weight"))
    usual = F.array(*[F.col("sums")[w] / weeks[w] if weeks[w] else F.col("mean") for w in range(7)])
    each_day = F.explode(F.sequence(F.lit(from_day), F.lit(from_day + timedelta(days - 1)))).alias("day")
    return (fitted.select(key, "real", "mean", "weight", usual.alias("usual"), each_day)
            .select(key, "day", F.greatest(F.lit(0.0), F.col("mean") + F.col("weight") * (F.get("usual", F.weekday("day")) - F.col("mean"))).alias("forecast"),
                    F.coalesce(F.try_element_at("real", F.col("day")), F.lit(0)).cast("long").alias("n")))
