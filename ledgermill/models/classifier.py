"""Train, evaluate and persist a logistic regression model.

Examples have a `features` vector, a `label` of 0, 1 or null, and a `held_out` flag.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.sources.results import ResultFolder, Run
from ledgermill.sources.scratch import materialize

MAX_ITERATIONS = 25
TOLERANCE = 1e-4


def train(
    examples: DataFrame, num_features: int, reg_param: float
) -> LogisticRegressionModel:
    """Fit a model on the labelled examples outside the holdout set.

    Duplicate examples are merged into one row weighted by their count. One all-zero example per
    class acts as a prior, so training still works with a single class or no labelled data.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), num_features)).alias("features"),
        F.col("id").alias("label"),
    )
    train_df = examples.where(~F.col("held_out") & F.col("label").isNotNull())
    weighted_df = (
        train_df.select(*prior.columns).union(prior).groupBy(*prior.columns).count()
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=reg_param,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    return estimator.fit(materialize(weighted_df))


def with_score(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace `features` with `score`, the predicted probability of label 1."""
    score = vector_to_array(F.col("probability"))[1].alias("score")
    return model.transform(examples).select(*examples.columns, score).drop("features")


def publish_model(
    run: Run, model: LogisticRegressionModel, examples: DataFrame
) -> None:
    """Write the model, the examples' `scores`, and the holdout metrics in `model_quality`."""
    model_path = f"{run.folder.path}/models/{run.id}"
    model.save(model_path)
    # Reload the model: a freshly trained one references its session, which cannot be sent to tasks.
    reloaded_model = LogisticRegressionModel.load(model_path)
    run.replace("scores", with_score(examples, reloaded_model))
    holdout_df = run.written("scores").where(
        F.col("held_out") & F.col("label").isNotNull()
    )
    class_counts = materialize(
        holdout_df.agg(
            F.count_if(F.col("label") == 1).alias("held_out_positives"),
            F.count_if(F.col("label") == 0).alias("held_out_negatives"),
        )
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(holdout_df) if all(class_counts.first()) else None
    quality_columns = {
        "area_under_roc": F.lit(auc).cast("double"),
        "model": F.lit(model_path),
    }
    run.replace("model_quality", class_counts.withColumns(quality_columns))


def load_model(results: ResultFolder) -> LogisticRegressionModel:
    """Load the most recently published model from a result folder."""
    return LogisticRegressionModel.load(results.read("model_quality").first().model)
