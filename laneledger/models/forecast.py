"""Forecast daily order volume per warehouse, several weeks ahead.

A single warehouse's series is too noisy to show seasonality, so the forecast is top-down: network
volume is forecast and then allocated to warehouses. All steps run on pre-aggregated daily counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.clock import date_of
from laneledger.sources.scratch import materialize

# Periods in days. A year of whole weeks keeps weekdays aligned.
_WEEK = 7
_MONTH = 4 * _WEEK
_HALF_YEAR = 26 * _WEEK
_YEAR = 52 * _WEEK


def order_volume_forecast(orders: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast ``horizon`` days past the last order and backtest on the last ``horizon`` days.

    The backtest uses only orders from before its period, and its rows include ``actual_orders``.
    """
    if not 0 < horizon <= _YEAR - _WEEK:
        raise ValueError(f"the horizon must be between 1 and {_YEAR - _WEEK} days")
    daily_orders = materialize(
        orders.groupBy("warehouse_id", date_of("order_ts").alias("day")).agg(
            F.count("*").alias("orders")
        )
    )
    # The backtest and the forecast each start at their own origin; age is days before that origin.
    forecast_start = F.date_add(F.max("day").over(Window.partitionBy()), 1)
    history = (
        daily_orders.withColumn("tomorrow", forecast_start)
        .withColumn(
            "origin", F.explode(F.array(F.date_sub("tomorrow", horizon), "tomorrow"))
        )
        .withColumn("age", F.datediff("origin", "day"))
    )
    step = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))
    network_daily = (
        history.filter(F.col("age") > 0).groupBy("origin", "age").sum("orders")
    )
    network_forecast = _forecast_network_orders(
        network_daily.toDF("origin", "age", "orders"), step
    )
    return (
        _compute_warehouse_shares(history)
        .withColumn("step", step)
        .join(network_forecast, ["origin", "step"], "left")
        .withColumn("day", F.date_add("origin", F.col("step")))
        .join(daily_orders, ["warehouse_id", "day"], "left")
        .select(
            "warehouse_id",
            F.col("day").alias("forecast_date"),
            F.when(F.col("day") < F.col("tomorrow"), F.zeroifnull("orders")).alias(
                "actual_orders"
            ),
            F.zeroifnull(F.col("share") * F.col("network_orders")).alias(
                "forecast_orders"
            ),
        )
    )


def _compute_warehouse_shares(history: DataFrame) -> DataFrame:
    """Compute each warehouse's share of past orders, weighted with a 26-week half-life."""
    age = F.col("age")
    weight = F.sum(F.when(age > 0, F.col("orders") * F.pow(0.5, age / _HALF_YEAR)))
    share = F.try_divide(weight, F.sum(weight).over(Window.partitionBy("origin")))
    return history.groupBy("origin", "tomorrow", "warehouse_id").agg(
        share.alias("share")
    )


def _forecast_network_orders(daily_orders: DataFrame, step: Column) -> DataFrame:
    """Forecast network orders ``step`` days after each origin as a level times a weekday factor.

    The level is the smoothed volume of the same days a year earlier, scaled by year-over-year
    growth. With insufficient history, it falls back to the mean of the last four weeks.
    """
    age, span = F.col("age"), F.col("span")
    lag = age + F.col("step")

    def sum_orders_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("orders"))))

    def daily_mean(period: int) -> Column:
        return sum_orders_if(age <= period) / F.least(span, F.lit(period))

    # A two-week triangular kernel weights all weekdays equally.
    last_year = (
        F.sum(F.col("orders") * F.greatest(_WEEK - F.abs(lag - _YEAR), F.lit(0)))
        / _WEEK**2
    )
    overlap = F.least(span - _YEAR, F.lit(_HALF_YEAR))
    growth = F.try_divide(
        sum_orders_if(age <= overlap),
        sum_orders_if(age.between(_YEAR + 1, _YEAR + overlap)),
    )
    level = F.coalesce(
        F.when(overlap >= _MONTH, last_year * growth), daily_mean(_MONTH)
    )

    in_whole_weeks = age <= span - F.pmod(span, F.lit(_WEEK))
    same_weekday = F.pmod(lag, F.lit(_WEEK)) == 0
    weekday_share = (sum_orders_if(in_whole_weeks & same_weekday) + 1) / (
        sum_orders_if(in_whole_weeks) + _WEEK
    )
    return (
        daily_orders.withColumn("span", F.max(age).over(Window.partitionBy("origin")))
        .withColumn("step", step)
        .groupBy("origin", "span", "step")
        .agg((level * _WEEK * weekday_share).alias("network_orders"))
    )
