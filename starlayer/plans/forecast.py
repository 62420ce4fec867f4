"""Monthly demand per product category, forecast from the months before a cut-off."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.plans.commerce import Commerce, over_sources

CUTOFF = "2023-07-01"
SEASON = 12
#: How strongly seasonal effects are drawn to none, in months of data: a calendar month seen twice
#: keeps a third of what it shows.
SEASON_WEIGHT = 4.0


def fitted_trend(counts: np.ndarray, first_month: int, ahead: int) -> np.ndarray:
    """The next ``ahead`` values of a monthly series: a straight trend plus an effect of each calendar
    month, by least squares with a penalty on the effects. Never negative.

    ``first_month`` is the calendar month of the first value, from 0. A series shorter than a year shows
    no season, and one shorter than half a year no trend either: its mean is repeated."""
    if len(counts) < SEASON // 2:
        return np.full(ahead, counts.mean() if len(counts) else 0.0)
    months = np.arange(len(counts) + ahead)
    season = np.eye(SEASON)[(first_month + months) % SEASON] if len(counts) >= SEASON else np.zeros((len(months), SEASON))
    design = np.column_stack([np.ones(len(months)), months / SEASON, season])
    penalty = np.diag([0.0, 0.0, *[SEASON_WEIGHT] * SEASON])
    seen = design[: len(counts)]
    weights = np.linalg.solve(seen.T @ seen + penalty, seen.T @ counts)
    return np.maximum(design[len(counts) :] @ weights, 0.0)


def demand_forecast(m: Commerce, cutoff: str = CUTOFF) -> DataFrame:
    """Forecast and actual items per category and month, from the cut-off's month to the latest purchase.

    Each category's series has one value a month, so one task fits it whatever the number of sales."""
    sales = m.gold("fact_sales").where(F.col("year").isNotNull())
    day = F.lit(cutoff).cast("date")
    number = F.col("year") * 12 + F.col("month") - 1
    # Days of the cut-off's month before it belong to the past, those from it on to the actual sales.
    sold = sales.groupBy(number.alias("at"), (F.col("order_date") < day).alias("past"), "product_id").agg(F.count(F.lit(1)).alias("n"))
    products = m.gold("dim_products").select("product_id", "category")
    counts = sold.join(products, "product_id", "left").groupBy("category", "at", "past").agg(F.sum("n").alias("n"))
    span = sales.agg(F.min(number).alias("first"), F.max(number).alias("last"))
    year, month = (int(part) for part in cutoff.split("-")[:2])
    start = year * 12 + month - 1

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = int(rows["first"].iloc[0]), int(rows["last"].iloc[0])
        past, later = rows[rows["past"]], rows[~rows["past"]].groupby("at")["n"].sum()
        months = np.arange(start, last + 1)
        if past.empty or not len(months):
            return pd.DataFrame({"category": [], "year": [], "month": [], "forecast_items": [], "actual_items": []})
        series = past.groupby("at")["n"].sum().reindex(range(first, start), fill_value=0).to_numpy(dtype=float)
        return pd.DataFrame(
            {
                "category": rows["category"].iloc[0],
                "year": months // 12,
                "month": months % 12 + 1,
                "forecast_items": fitted_trend(series, first % 12, len(months)),
                "actual_items": later.reindex(months, fill_value=0).to_numpy(),
            }
        )

    columns = "category string, year int, month int, forecast_items double, actual_items bigint"
    return counts.crossJoin(F.broadcast(span)).groupBy("category").applyInPandas(forecast, columns)


@over_sources
def category_demand_forecast(m: Commerce) -> DataFrame:
    """:func:`demand_forecast` from July 2023 on."""
    return demand_forecast(m)
