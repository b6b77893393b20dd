"""Model training and inference on accounting data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.models import colour_marks, name_matches, revenue
from ledgermill.models.classifier import load_model
from ledgermill.models.layouts import recover_sheets
from ledgermill.operators.sheets import SheetSplit
from ledgermill.sources.archives import read_customers
from ledgermill.sources.results import ResultFolder
from ledgermill.sources.tables import read_table, read_tables
from ledgermill.vocabulary import LINE_HEADINGS, UPLOADED_SHEET_KEY


def name_match_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hold_out_from: date = name_matches.HOLD_OUT_FROM,
) -> DataFrame:
    """Train and save the name matching model; return each candidate pair's match probability.

    The model uses name similarity features, with clerks' reviews as labels. Reviews on or after
    `hold_out_from` are held out for evaluation, and the metrics are written to `model_quality`.
    """
    results = ResultFolder.at(spark, output_dir)
    reviews = read_table(spark, data_dir, "match_reviews")
    name_matches.train_name_model(
        reviews, read_customers(spark, data_dir), results, hold_out_from
    )
    return results.read("scores").drop("label")


def score_undecided_matches(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Score unlabelled candidate pairs with the model saved in `model_dir`."""
    unlabelled = read_table(spark, data_dir, "match_reviews").where(
        F.col("same_party").isNull()
    )
    model = load_model(ResultFolder(spark, model_dir))
    return name_matches.score_pairs(unlabelled, read_customers(spark, data_dir), model)


def colour_mark_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hold_out_from: date = colour_marks.HOLDOUT_START_DATE,
) -> DataFrame:
    """Train and save the colour mark model; return each line's probability of being marked.

    A high score on an unmarked line suggests a missed mark. Fill colours are not used as features.
    Uploads on or after `hold_out_from` are held out for evaluation; see `model_quality`.
    """
    results = ResultFolder.at(spark, output_dir)
    uploads, sheet_rows = read_tables(spark, data_dir, "uploads", "sheet_rows")
    colour_marks.train_mark_model(uploads, sheet_rows, results, hold_out_from)
    return results.read("scores").drop("label")


def find_forgotten_marks(
    spark: SparkSession, data_dir: str, model_dir: str, lowest_score: float = 0.5
) -> DataFrame:
    """Return unmarked lines that score at least `lowest_score` with the model in `model_dir`."""
    lines = SheetSplit(read_table(spark, data_dir, "sheet_rows")).booked_lines()
    scored = colour_marks.score_lines(lines, load_model(ResultFolder(spark, model_dir)))
    return scored.where(F.col("score") >= lowest_score).select(
        *UPLOADED_SHEET_KEY, "row_idx", "invoice_type", *LINE_HEADINGS, "score"
    )


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date = revenue.FIRST_FORECAST_MONTH,
) -> DataFrame:
    """Forecast three months of net sales per company, including actuals where available.

    Only months before `first_month` are used for training. `forecast_error` compares the model's
    error with a baseline that predicts each company's mean.
    """
    results = ResultFolder.at(spark, output_dir)
    revenue.publish_forecast(
        read_table(spark, data_dir, "invoice_lines"), results, first_month
    )
    return results.read("forecast").drop("company_mean")


def sheet_layout_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover invoice lines from sheets with malformed titles or headers.

    Title and column patterns are learned from successfully split sheets. Recovered lines are for
    manual review and are not booked by any job. `unrecovered_sheets` lists failures with reasons.
    """
    results = ResultFolder.at(spark, output_dir)
    recover_sheets(SheetSplit(read_table(spark, data_dir, "sheet_rows")), results)
    return results.read("recovered_lines")
