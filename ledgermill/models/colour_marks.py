"""Predict which lines clerks colour-mark as excluded from booking, using non-colour features."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.periods import month_of_sheet, parse_invoice_date
from ledgermill.functions.text import char_ngrams, or_empty
from ledgermill.models import classifier
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.sheets import SheetSplit
from ledgermill.sources.results import ResultFolder
from ledgermill.sources.scratch import materialize
from ledgermill.vocabulary import UPLOADED_SHEET_KEY

HOLDOUT_START_DATE = date(2026, 4, 1)
FEATURE_COUNT = 2**12
REG_PARAM = 1e-4
# Default year for dates entered without one. Only the parsed month is used.
REFERENCE_LEAP_YEAR = 2000


def train_mark_model(
    uploads: DataFrame,
    sheet_rows: DataFrame,
    results: ResultFolder,
    holdout_start_date: date = HOLDOUT_START_DATE,
) -> None:
    """Train on lines uploaded before the holdout date; publish the model and every line's score."""
    held_out = (F.col("uploaded_at").cast("date") >= holdout_start_date).alias(
        "held_out"
    )
    with results.publish() as run:
        lines = SheetSplit(sheet_rows).lines()
        uploaded_lines = lookup_join(
            lines, uploads.select("upload_id", held_out), ["upload_id"], "inner"
        )
        label = F.col("marked").cast("int").alias("label")
        examples = materialize(
            _with_features(uploaded_lines).select(
                *UPLOADED_SHEET_KEY, "row_idx", "marked", "held_out", label, "features"
            )
        )
        classifier.publish_model(
            run, classifier.train(examples, FEATURE_COUNT, REG_PARAM), examples
        )


def score_lines(lines: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add `score`, the probability that a clerk would mark the line, to `SheetSplit` lines."""
    return classifier.with_score(_with_features(lines), model)


def _with_features(lines: DataFrame) -> DataFrame:
    """Hash remark character bigrams and a few categorical features, so no vocabulary is needed."""
    gross = F.col("gross_total")
    invoice_month = F.month(
        parse_invoice_date(F.col("invoice_date"), F.lit(REFERENCE_LEAP_YEAR))
    )
    categorical_features = {
        "section": F.col("invoice_type"),
        "sign": F.signum(gross),
        "digits": F.floor(F.log10(F.abs(gross) + 1)),
        "in_month": invoice_month == month_of_sheet(F.col("sheet_name")),
        "numbered": F.col("invoice_no").rlike("[0-9]"),
    }
    tokens = F.concat(
        F.array(
            *[
                F.concat_ws("=", F.lit(name), value)
                for name, value in categorical_features.items()
            ]
        ),
        char_ngrams(or_empty("remark"), 2),
    )
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=FEATURE_COUNT, binary=True
    )
    return hasher.transform(lines.withColumn("tokens", tokens)).drop("tokens")
