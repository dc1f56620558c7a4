"""What each campaign itself added to the sales of a SKU."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.plans.attribution import with_day


def _seasons(first: dt.date, last: dt.date) -> np.ndarray:
    """An orthonormal basis of all series that are a sum of values per month and per weekday."""
    days = pd.date_range(first, last)
    kinds = pd.get_dummies(pd.DataFrame({"month": days.strftime("%Y-%m"), "weekday": days.strftime("%a")})).to_numpy(float)
    basis, sizes, _ = np.linalg.svd(kinds, full_matrices=False)
    return basis[:, sizes > 1e-9 * sizes[0]]


def _fit(first: dt.date, last: dt.date) -> Callable:
    def fit(sales: pd.DataFrame, live: pd.DataFrame) -> pd.DataFrame:
        basis = _seasons(first, last)
        place = lambda days: (pd.to_datetime(days) - pd.Timestamp(first)).dt.days.to_numpy()
        units = np.zeros(len(basis))
        units[place(sales["day"])] = sales["units"]
        names, which = np.unique(live["campaign"].to_numpy(str), return_inverse=True)
        on = np.zeros((len(basis), len(names)))
        on[place(live["day"]), which] = 1
        # Without their seasonal parts, units depend on the campaigns alone.
        own = on - basis @ (basis.T @ on)
        effects = np.linalg.solve(own.T @ own + np.eye(len(names)), own.T @ units)
        sku = live["sku"].iloc[0] if len(live) else None
        return pd.DataFrame({"campaign": names, "sku": sku, "live_days": on.sum(axis=0).astype("int32"), "daily_effect": effects.round(4) + 0.0})

    return fit


def campaign_effects(tm: DataFrame, calendar: DataFrame) -> DataFrame:
    """Units that each campaign added to a SKU's sales per live day.

    A SKU's daily units are taken as a value for the month, one for the weekday
    and one for each live campaign. Least squares tells these apart, so that
    neither the season nor an overlapping campaign counts twice. Effects are
    held towards 0, which settles those that the days alone can't separate.

    Each SKU is fitted by itself, on one row per day. Campaign days before the
    first or after the last sale of the shop don't count.
    """
    sales = with_day(tm).groupBy("sku", "day").agg(F.sum("quantity").cast("double").alias("units"))
    first, last = sales.agg(F.min("day"), F.max("day")).first()
    schema = "campaign string, sku string, live_days int, daily_effect double"
    if first is None:
        return tm.sparkSession.createDataFrame([], schema)
    live = calendar.where(F.col("day").between(F.lit(first), F.lit(last)) & F.col("campaign").isNotNull()).select("sku", "day", "campaign").distinct()
    promoted = sales.join(live.select("sku").distinct(), "sku", "left_semi")
    return promoted.groupBy("sku").cogroup(live.groupBy("sku")).applyInPandas(_fit(first, last), schema)
