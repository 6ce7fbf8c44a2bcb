"""Exact quantiles per group, also where one group holds much of the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def exact_percentiles(rows: DataFrame, key: str, value: str, percents: Sequence[int],
                      width: int = 3600) -> DataFrame:
    """Per key and percent, the least whole number that so many percent of the key's values don't exceed.

    Returns ``key``, ``percent`` and ``value``; NULL values don't count. Equal
    values are counted before they are shuffled. Running sums over ranges of
    ``width`` numbers then find the range with the answer, and only the counts of
    that range are sorted, so no task sees more than ``width`` values of a key.
    """
    counted = (rows.filter(f"{value} IS NOT NULL").groupBy(key, value).count()
               .selectExpr(key, value, "count", f"floor({value} / {width}) AS _range"))
    ranges = counted.groupBy(key, "_range").agg({"count": "sum"}).withColumnRenamed("sum(count)", "_n")
    sums = ranges.selectExpr(
        "*", f"sum(_n) OVER (PARTITION BY {key} ORDER BY _range) - _n AS _before",
        f"sum(_n) OVER (PARTITION BY {key}) AS _all").selectExpr(
        "*", f"explode(array({', '.join(str(p) for p in percents)})) AS percent")
    found = sums.filter("100 * _before < percent * _all AND percent * _all <= 100 * (_before + _n)")
    running = counted.join(found.drop("_n"), [key, "_range"]).selectExpr(
        key, value, "percent", "_all",
        f"_before + sum(count) OVER (PARTITION BY {key}, percent ORDER BY {value}) AS _up_to")
    return (running.filter("100 * _up_to >= percent * _all").groupBy(key, "percent").agg({value: "min"})
            .withColumnRenamed(f"min({value})", value))
