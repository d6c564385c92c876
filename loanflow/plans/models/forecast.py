"""Seven-day forecast of daily application volume per region."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from loanflow.errors import ConfigurationError
from loanflow.functions.times import utc_date
from loanflow.sources.workspace import materialize

# Application count at which a region's trend and seasonality weigh as much as the pooled ones.
_CREDIBILITY_ROWS = 2000
_WEEKDAYS = range(7)


def forecast_volume(
    applications: DataFrame, train_start: date, train_end: date
) -> DataFrame:
    """Fit on ``train_start`` through ``train_end`` and forecast the next seven days.

    Each region's weekly totals are extrapolated linearly and split by day-of-week seasonality.
    Small regions shrink both toward the pooled estimates. ``actual_count`` is for evaluation only.
    """
    forecast_start = train_end + timedelta(days=1)
    num_days = (forecast_start - train_start).days
    num_weeks = num_days // 7
    if num_weeks < 2:
        raise ConfigurationError("a trend needs at least two weeks of history")

    day = col("day")
    in_full_weeks = day.between(-7 * num_weeks, -1)
    # Center the week index so the least-squares slope reduces to a single weighted sum.
    next_week = (num_weeks + 1) / 2
    sum_squares = sum((week - next_week) ** 2 for week in range(1, num_weeks + 1))
    slope = (
        F.sum(when(in_full_weeks, floor(day / 7) + next_week).otherwise(0))
        / sum_squares
    )
    stats = {
        "slope": slope,
        **{
            f"weekday_{n}": count_if(in_full_weeks & (pmod(day, 7) == n))
            for n in _WEEKDAYS
        },
    }
    regions = materialize(
        applications.withColumn(
            "day", datediff(utc_date("event_ts"), lit(forecast_start))
        )
        .filter(day.between(-num_days, 6))
        .groupBy("region_code")
        .agg(
            bool_or(day < 0).alias("has_history"),
            count_if(in_full_weeks).alias("volume"),
            array(*(count_if(day == n) for n in _WEEKDAYS)).alias("actual"),
            *(value.alias(name) for name, value in stats.items()),
        )
        .filter("has_history"),
        "region-volumes",
    )
    pooled = regions.agg(
        *(
            zeroifnull(try_divide(F.sum(name), F.sum("volume"))).alias(name)
            for name in stats
        )
    ).first()

    def smooth_rate(name: str) -> Column:
        return (col(name) + _CREDIBILITY_ROWS * pooled[name]) / (
            col("volume") + _CREDIBILITY_ROWS
        )

    week_total = col("volume") * (1 / num_weeks + next_week * smooth_rate("slope"))

    def forecast_day(weekday: int) -> Column:
        expected = week_total * smooth_rate(f"weekday_{weekday}")
        return struct(
            lit(forecast_start + timedelta(days=weekday)).alias("forecast_date"),
            col("actual")[weekday].alias("actual_count"),
            greatest(expected, lit(0.0)).alias("forecast_count"),
        )

    return regions.select("region_code", inline(array(*map(forecast_day, _WEEKDAYS))))
