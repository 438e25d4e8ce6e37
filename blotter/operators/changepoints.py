"""Months in which the level of a series of counts shifted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .reports import COUNT
from .trends import monthly_trend_by_area

SHIFTS = "area_name string, year int, month int, mean_before double, mean_after double"


def best_split(counts: np.ndarray) -> list[int]:
    """Places at which cutting the series makes its segments' levels most likely, at a cost of 2 ln(length) a cut.

    The best split up to each place continues the best one up to its last cut.
    """
    total, size = np.concatenate([[0], np.cumsum(counts, dtype=float)]), len(counts)
    cost, last = np.zeros(size + 1), np.zeros(size + 1, int)
    cost[0] = -2 * np.log(size)
    for end in range(1, size + 1):
        sums, lengths = total[end] - total[:end], end - np.arange(end)
        gain = sums * np.log(np.where(sums > 0, sums / lengths, 1))
        all_of_them = cost[:end] + 2 * np.log(size) - gain
        last[end] = all_of_them.argmin()
        cost[end] = all_of_them[last[end]]
    cuts, at = [], last[size]
    while at:
        cuts.insert(0, int(at))
        at = last[at]
    return cuts


def _shifts(series: pd.DataFrame) -> pd.DataFrame:
    """Shifts of one area, from its counted months; there are only as many as the records span."""
    months = (series["year"] * 12 + series["month"] - 1).to_numpy()
    counts = np.zeros(months.max() - months.min() + 1)
    counts[months - months.min()] = series[COUNT]
    edges = [0, *best_split(counts), len(counts)]
    means = [counts[a:b].mean() for a, b in zip(edges, edges[1:])]
    rows = [(series["area_name"].iloc[0], *divmod(int(months.min()) + cut, 12), before, after)
            for cut, before, after in zip(edges[1:-1], means, means[1:])]
    found = pd.DataFrame(rows, columns=[c.split()[0] for c in SHIFTS.split(", ")])
    return found.assign(month=found["month"] + 1)


def count_changepoints(cleaned: DataFrame) -> DataFrame:
    """Lasting shifts of each area's monthly incidents: the first month after each, with the means of the months
    before and after it, up to the next shift. Months without incidents count as 0."""
    monthly = monthly_trend_by_area(cleaned.where(F.col("year").isNotNull()))
    return monthly.groupBy("area_name").applyInPandas(_shifts, SHIFTS)
