"""Forecast of early ends of running loan holidays, at several dates, each learned from what was recorded before it.

The register is turned into states with the span of time in which each was the last word. A holiday running on a day is an
example for all later dates at which its outcome is known. Examples are counted by cell, a combination of binned features,
before the dates are spread out. What one date learns from therefore grows with the number of cells, not of holidays.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOLIDAY = ["deal_rk", "loan_holiday_start_date"]
#: Holiday type, product, planned length in months, deal sum in half powers of two, and tenths of the planned time gone.
CELL = ["holiday_type", "product", "months", "sum_size", "tenths"]
#: Weight of the penalty on the model's coefficients, in examples.
RIDGE = 2.0


def register_states(register: DataFrame) -> DataFrame:
    """Each holiday's states with ``since`` and ``until``: a state holds at every moment after since, up to until.

    Of entries recorded at one moment the one with an ending counts, an early one first, then the later planned finish.
    """
    entry = F.struct("loan_holiday_finish_flg", "loan_holiday_finish_date", "loan_holiday_type_cd", "product_rk", "deal_sum")
    last = register.groupBy(*HOLIDAY, "recorded_ts").agg(F.max(entry).alias("entry"))
    following = F.lead("recorded_ts").over(Window.partitionBy(*HOLIDAY).orderBy("recorded_ts"))
    return last.select(*HOLIDAY, F.col("recorded_ts").alias("since"), following.alias("until"), "entry.*")


def running_holidays(states: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Holidays without a recorded ending on the given dates and on all starts of months before the last one, with their cells."""
    start, finish = F.col("loan_holiday_start_date"), F.col("loan_holiday_finish_date")
    last = F.least(finish, F.to_date("until"), F.lit(max(dates)))
    first = F.trunc(F.greatest(start, F.to_date("since")), "month").cast("date")
    months = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))
    given = F.array(*[F.lit(d) for d in dates])
    days = F.filter(F.array_union(F.coalesce(months, given), given), lambda d: (
        d.between(start, finish) & (F.col("since") < d.cast("timestamp_ntz"))
        & F.coalesce(F.col("until") >= d.cast("timestamp_ntz"), F.lit(True))))
    planned = F.greatest(F.datediff(finish, start), F.lit(1))
    size = F.floor(2 * F.log2(F.greatest(F.col("deal_sum").cast("double"), F.lit(1.0)))).cast("int")
    running = states.where(F.col("loan_holiday_finish_flg").isNull()).withColumn("day", F.explode(days))
    return running.select(
        *HOLIDAY, "day", finish.alias("planned_finish"),
        F.coalesce("loan_holiday_type_cd", F.lit("")).alias("holiday_type"),
        F.coalesce(F.col("product_rk").cast("string"), F.lit("")).alias("product"),
        F.round(planned / 30).cast("int").alias("months"),
        F.coalesce(size, F.lit(-1)).alias("sum_size"),
        F.floor(10 * F.datediff("day", start) / planned).cast("int").alias("tenths"),
    )


def known_outcomes(running: DataFrame, states: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Per date and cell: how many examples had ended by then (``ended``), and how many of them early (``early``).

    A holiday counts once its planned time is over. Before that only early ends are known, which would tip the scales.
    """
    outcomes = states.where(F.col("loan_holiday_finish_flg").isNotNull()).select(*HOLIDAY, "since", "until", "loan_holiday_finish_flg")
    learned_on = F.filter(F.array(*[F.lit(d) for d in sorted(set(dates))]), lambda d: (
        (d > F.col("planned_finish")) & (F.col("since") < d.cast("timestamp_ntz"))
        & F.coalesce(F.col("until") >= d.cast("timestamp_ntz"), F.lit(True))))
    examples = running.join(outcomes, HOLIDAY).withColumn("dates", learned_on).where(F.size("dates") > 0)
    counted = examples.groupBy("dates", *CELL).agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("loan_holiday_finish_flg").alias("early"))
    return counted.select(F.explode("dates").alias("score_date"), *CELL, "ended", "early").groupBy("score_date", *CELL).agg(
        F.sum("ended").alias("ended"), F.sum("early").alias("early"))


def _design(cells: pd.DataFrame) -> np.ndarray:
    """Numeric features of cells: a constant, the scaled bins with the square of the time gone, and a column for each category."""
    sizes = cells["sum_size"].to_numpy(float)
    unknown = sizes < 0
    gone = cells["tenths"].to_numpy(float) / 10
    months = np.log1p(np.maximum(cells["months"].to_numpy(float), 0))
    columns = [np.ones(len(cells)), np.where(unknown, 0, (sizes - 38) / 4), unknown.astype(float), gone, gone**2, months, months * gone]
    for name in ("holiday_type", "product"):
        codes, values = pd.factorize(cells[name], sort=True)
        columns += [(codes == n).astype(float) for n in range(len(values))]
    return np.column_stack(columns)


def cell_chances(cells: pd.DataFrame) -> pd.DataFrame:
    """The chance of an early end for each cell of one date, by a penalised logistic regression on the counts.

    Without examples of both outcomes every chance is their share, or one half without any.
    """
    cells = cells.sort_values(CELL, ignore_index=True)
    ended, early = cells["ended"].to_numpy(float), cells["early"].to_numpy(float)
    if 0 < early.sum() < ended.sum():
        x = _design(cells)
        penalty = np.full(x.shape[1], RIDGE)
        penalty[0] = 1e-6
        weights = np.zeros(x.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (early - ended * p) - penalty * weights
            step = np.linalg.solve((x * (ended * p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
            weights += step
            if np.abs(step).max() < 1e-9:
                break
        cells["p_early"] = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    else:
        cells["p_early"] = early.sum() / ended.sum() if ended.sum() else 0.5
    return cells[["score_date", *CELL, "p_early"]]


def early_end_forecast(register: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Each loan holiday running on one of the dates with p_early, the chance that the borrower ends it early.

    Entries recorded on or after a date bear on none of its rows.
    """
    states = register_states(register)
    running = running_holidays(states, dates)
    scored = running.where(F.col("day").isin(*[F.lit(d) for d in dates])).withColumnRenamed("day", "score_date")
    asked = scored.select("score_date", *CELL).distinct().withColumns({c: F.lit(0).cast("long") for c in ("ended", "early")})
    cells = known_outcomes(running, states, dates).unionByName(asked)
    cells = cells.groupBy("score_date", *CELL).agg(F.sum("ended").alias("ended"), F.sum("early").alias("early"))
    schema = "score_date date, holiday_type string, product string, months int, sum_size int, tenths int, p_early double"
    chances = cells.groupBy("score_date").applyInPandas(cell_chances, schema)
    return scored.join(chances, ["score_date", *CELL]).select("score_date", *HOLIDAY, "p_early")
