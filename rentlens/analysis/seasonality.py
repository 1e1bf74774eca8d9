"""Price, availability and revenue trends by day, month and weekday.

``daily_summary`` scans the calendar once, and every trend is aggregated from its output. Missing
prices are excluded, except in revenue, where they count as 0.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    sqrt,
    trunc,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from rentlens.functions.parsing import (
    month_label,
    parse_date,
    parse_flag,
    parse_money,
    weekday_name,
    weekday_number,
)
from rentlens.operators.bootstrap import bootstrap_confidence_interval
from rentlens.operators.columns import with_pushdown_barrier
from rentlens.scratch import materialize

# Half-width of a 95% confidence interval, in standard errors.
CONFIDENCE_Z_SCORE = 1.96


def daily_summary(calendar: DataFrame) -> DataFrame:
    """Aggregate counts and price moments per city and ``night`` (null for unparseable dates).

    Rows are grouped by the raw date string, so each date is parsed once per city, not per row.
    """
    nights = calendar.select(
        "city",
        "date",
        parse_flag(col("available"), otherwise=0).alias("available"),
        parse_money(col("price")).alias("price"),
    )
    days = nights.groupBy("city", "date").agg(
        count("*").alias("nights"),
        F.sum("available").alias("available_nights"),
        count("price").alias("n"),
        F.sum("price").alias("price_sum"),
        var_pop("price").alias("price_variance"),
        zeroifnull(F.sum(col("price") * col("available"))).alias("revenue_sum"),
    )
    return with_pushdown_barrier(days, night=parse_date(col("date"))).drop("date")


def daily_price_trend(days: DataFrame) -> DataFrame:
    """Compute the daily mean price per city, with a 95% confidence interval."""
    mean = try_divide("price_sum", "n")
    return _drop_null_dates(days).select(
        "city",
        "night",
        "n",
        mean.alias("mean_price"),
        *_confidence_bounds(mean, col("price_variance"))
    )


def monthly_price_trend(days: DataFrame) -> DataFrame:
    """Compute the mean price over all nights per city and month, with a 95% confidence interval."""
    month_window = Window.partitionBy("city", "month_start")
    month_mean = try_divide(
        F.sum("price_sum").over(month_window), F.sum("n").over(month_window)
    )
    deviation = try_divide("price_sum", "n") - month_mean
    months = (
        _with_month(days)
        .withColumn(
            "squares", col("n") * (col("price_variance") + deviation * deviation)
        )
        .groupBy("city", "month_start", "month_label")
        .agg(*[F.sum(name).alias(name) for name in ("n", "price_sum", "squares")])
    )
    mean = try_divide("price_sum", "n")
    bounds = _confidence_bounds(mean, try_divide("squares", "n"))
    return months.select(
        "city", "month_start", "month_label", "n", mean.alias("mean_price"), *bounds
    )


def monthly_availability_trend(days: DataFrame) -> DataFrame:
    """Compute the monthly availability rate (0 to 1) per city, with a 95% confidence interval."""
    months = (
        _with_month(days)
        .groupBy("city", "month_start", "month_label")
        .agg(
            F.sum("nights").alias("n"),
            (F.sum("available_nights") / F.sum("nights")).alias("available_share"),
        )
    )
    share = col("available_share")
    return months.select("*", *_confidence_bounds(share, share * (1 - share)))


def weekday_price(days: DataFrame) -> DataFrame:
    """Compute the mean price per city for all seven weekdays, including those with no data."""
    matches_weekday = weekday_number(col("night")) == col("weekday_no")
    n = zeroifnull(F.sum(when(matches_weekday, col("n"))))
    price_sum = F.sum(when(matches_weekday, col("price_sum")))
    return (
        days.withColumn("weekday_no", explode(sequence(lit(1), lit(7))))
        .groupBy("city", "weekday_no", weekday_name(col("weekday_no")).alias("weekday"))
        .agg(n.alias("n"), try_divide(price_sum, n).alias("mean_price"))
    )


def weekday_revenue(days: DataFrame) -> DataFrame:
    """Compute the mean nightly revenue per city and weekday, omitting weekdays with no data."""
    return (
        _drop_null_dates(days)
        .withColumn("weekday_no", weekday_number(col("night")))
        .groupBy("city", "weekday_no", weekday_name(col("weekday_no")).alias("weekday"))
        .agg(
            F.sum("nights").alias("n"),
            (F.sum("revenue_sum") / F.sum("nights")).alias("mean_revenue"),
        )
    )


def monthly_price_bootstrap_band(calendar: DataFrame) -> DataFrame:
    """Compute the monthly mean price per city, with a 95% bootstrap CI that reflects skewness."""
    nights = with_pushdown_barrier(
        calendar, month_start=trunc(parse_date(col("date")), "month")
    )
    counts = (
        nights.filter(col("month_start").isNotNull())
        .groupBy("city", "month_start", "price")
        .count()
        .groupBy("city", "month_start", parse_money(col("price")).alias("value"))
        .agg(F.sum("count").alias("n"))
    )
    intervals = bootstrap_confidence_interval(
        materialize(counts, "monthly-prices"), ["city", "month_start"]
    )
    return intervals.withColumnRenamed("mean", "mean_price")


def _drop_null_dates(days: DataFrame) -> DataFrame:
    return days.filter(col("night").isNotNull())


def _with_month(days: DataFrame) -> DataFrame:
    night = col("night")
    return _drop_null_dates(days).withColumns(
        {"month_start": trunc(night, "month"), "month_label": month_label(night)}
    )


def _confidence_bounds(mean: Column, population_variance: Column) -> list[Column]:
    half_width = CONFIDENCE_Z_SCORE * sqrt(
        try_divide(population_variance, col("n") - 1)
    )
    return [
        (mean - half_width).alias("band_low"),
        (mean + half_width).alias("band_high"),
    ]
