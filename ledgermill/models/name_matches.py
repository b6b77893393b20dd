"""Predict whether a written name matches an archived customer, using clerk reviews as labels."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.text import clean_name, or_empty
from ledgermill.models import classifier
from ledgermill.operators.joins import lookup_join
from ledgermill.sources.results import ResultFolder
from ledgermill.sources.scratch import materialize
from ledgermill.vocabulary import NAME_FIELDS

HOLD_OUT_FROM = date(2026, 7, 1)
REG_PARAM = 1e-3


def train_name_model(
    reviews: DataFrame,
    customers: DataFrame,
    results: ResultFolder,
    holdout_start_date: date = HOLD_OUT_FROM,
) -> None:
    """Train on reviews made before the holdout date; publish the model and every pair's score."""
    label = F.when(F.col("same_party").isin(0, 1), F.col("same_party"))
    in_holdout_period = F.col("reviewed_at").cast("date") >= holdout_start_date
    with results.publish() as run:
        examples = materialize(
            _add_match_features(reviews, customers).select(
                "review_id",
                (in_holdout_period | label.isNull()).alias("held_out"),
                label.alias("label"),
                "features",
            )
        )
        model = classifier.train(examples, len(_similarity_features()), REG_PARAM)
        classifier.publish_model(run, model, examples)


def score_pairs(
    pairs: DataFrame, customers: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add a match `score` to each pair of a `written_name` and an archived `party_code`."""
    return classifier.with_score(_add_match_features(pairs, customers), model)


def _add_match_features(pairs: DataFrame, customers: DataFrame) -> DataFrame:
    aliases = customers.select(
        "party_code",
        *[clean_name(or_empty(field)).alias(f"_{field}") for field in NAME_FIELDS],
    )
    distances = {
        f"_{field}_edits": F.levenshtein("_written", f"_{field}")
        for field in NAME_FIELDS
    }
    return (
        lookup_join(
            pairs.where(F.col("written_name").isNotNull()),
            aliases,
            ["party_code"],
            "inner",
        )
        .withColumn("_written", clean_name("written_name"))
        .withColumns(distances)
        .select(
            *pairs.columns,
            array_to_vector(F.array(*_similarity_features())).alias("features"),
        )
    )


def _similarity_features() -> list[Column]:
    """Build similarity features in [0, 1] between the written name and each alias.

    An alias's features are all 0 if either name is empty. Abbreviation only deletes characters, so
    edit distance beyond the length difference separates a shortened name from another company's.
    """
    features = []
    for field in NAME_FIELDS:
        written_name = F.col("_written")
        alias = F.col(f"_{field}")
        edit_distance = F.col(f"_{field}_edits")
        excess_edits = edit_distance - F.abs(F.length(written_name) - F.length(alias))
        num_unmatched_chars = F.length(
            F.call_function("translate", written_name, alias, F.lit(""))
        )
        signals = (
            1 - edit_distance / F.greatest(F.length(written_name), F.length(alias)),
            edit_distance <= 1,
            excess_edits == 0,
            excess_edits <= 1,
            num_unmatched_chars == 0,
            num_unmatched_chars <= 1,
        )
        is_comparable = (written_name != "") & (alias != "")
        features += [
            F.when(is_comparable, signal.cast("double")).otherwise(0.0)
            for signal in signals
        ]
    return features
