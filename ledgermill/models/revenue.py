"""Forecast monthly revenue as a per-company level times a seasonal factor shared by all companies."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.lines import is_sales_line
from ledgermill.functions.money import sum_money
from ledgermill.sources.results import ResultFolder
from ledgermill.sources.scratch import materialize
from ledgermill.vocabulary import COMPANY_MONTH_KEY

FIRST_FORECAST_MONTH = date(2026, 10, 1)
FORECAST_MONTHS = 3
HALF_LIFE_MONTHS = 6
# Shrink each seasonal factor toward 1 with a prior worth this many average company-months.
SEASONALITY_PRIOR_WEIGHT = 10


def publish_forecast(
    invoice_lines: DataFrame,
    results: ResultFolder,
    first_month: date = FIRST_FORECAST_MONTH,
) -> None:
    """Publish the `forecast` and its `forecast_error`, compared with a company-mean baseline."""
    with results.publish() as run:
        run.replace("forecast", forecast_revenue(invoice_lines, first_month))
        actual = F.col("actual_net")
        errors = run.written("forecast").agg(
            F.count(actual).alias("known_months"),
            F.sum(F.abs(F.col("forecast_net") - actual)).alias("forecast_error"),
            F.sum(F.abs(F.col("company_mean") - actual)).alias("company_mean_error"),
        )
        run.replace("forecast_error", errors)


def forecast_revenue(invoice_lines: DataFrame, first_month: date) -> DataFrame:
    """Return each company's monthly `forecast_net` for one quarter, with `actual_net` if known.

    Only months before `first_month` are used for fitting. The level is an exponentially weighted
    mean of deseasonalised revenue on a cube-root scale. Like a median, this dampens outliers, and
    it still handles zero and negative revenue.
    """
    start = F.lit(first_month.replace(day=1))
    monthly_revenue = materialize(
        invoice_lines.where(is_sales_line())
        .groupBy(*COMPANY_MONTH_KEY)
        .agg(sum_money("net_amount").alias("actual_net"))
    )
    history = monthly_revenue.where(F.col("acct_month") < start).withColumn(
        "revenue", F.col("actual_net").cast("double")
    )
    seasonal_factors = F.broadcast(_compute_seasonal_factors(history))

    def add_seasonal_factor(df: DataFrame) -> DataFrame:
        join_condition = F.month("acct_month") == F.col("month")
        return df.join(seasonal_factors, join_condition, "left").fillna({"season": 1.0})

    weight = F.pow(0.5, F.months_between(start, "acct_month") / HALF_LIFE_MONTHS)
    mean_cbrt = F.try_divide(
        F.sum(weight * F.cbrt(F.col("revenue") / F.col("season"))), F.sum(weight)
    )
    forecast_months = F.array(
        *[F.add_months(start, offset) for offset in range(FORECAST_MONTHS)]
    )
    levels = (
        add_seasonal_factor(history)
        .groupBy("company_id")
        .agg(F.pow(mean_cbrt, 3).alias("level"), F.avg("revenue").alias("company_mean"))
        .withColumn("acct_month", F.explode(forecast_months))
    )
    forecast = (F.coalesce("level", "company_mean") * F.col("season")).alias(
        "forecast_net"
    )
    return (
        add_seasonal_factor(levels)
        .join(monthly_revenue, list(COMPANY_MONTH_KEY), "left")
        .select(*COMPANY_MONTH_KEY, "actual_net", forecast, "company_mean")
    )


def _compute_seasonal_factors(history: DataFrame) -> DataFrame:
    """Compute each calendar `month`'s geometric mean of revenue relative to the company baseline."""
    log_revenue = F.log("revenue")
    return (
        history.where(F.col("revenue") > 0)
        .withColumn(
            "lift",
            log_revenue - F.avg(log_revenue).over(Window.partitionBy("company_id")),
        )
        .groupBy(F.month("acct_month").alias("month"))
        .agg(
            F.exp(F.sum("lift") / (F.count("*") + SEASONALITY_PRIOR_WEIGHT)).alias(
                "season"
            )
        )
    )
