"""Document quality classification with site-level empirical Bayes priors.

A text classifier scores each document independently. Its predicted probabilities for *all*
documents are summed by path and by host. Host defect rates are shrunk towards the corpus rate, and
path rates towards their host's, using Beta priors whose strength is estimated from the variance
between hosts and between paths. Large sites are therefore barely shrunk, while sparse sites stay
close to the prior. The path's posterior is then the prior that each document's evidence updates.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.batches import make_text_udf
from ledgermill.llm.rows import settle, unpack_rows
from ledgermill.llm.text_classifier import fit_label_models, weigh_evidence
from ledgermill.operators.joins import lookup_join

DEFECT_CONDITIONS = {"poor": "quality = 0", "toxic": "toxic = 1"}
# Bounds on prior strength, as document pseudo-counts. The maximum means no between-group variance.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e12
_PROBABILITY_EPSILON = 1e-6


def url_host(url_col: str) -> Column:
    """Extract the lowercase host from a URL column, without a leading `www.`; null if missing."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url_col, F.lit("HOST"))), r"^www\.", ""
    )


def url_section(url_col: str) -> Column:
    """Extract the first path directory from a URL column; empty for top-level pages."""
    return F.regexp_extract(F.try_parse_url(url_col, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    most_examples: int = 20_000,
    max_risk: float = 0.5,
) -> DataFrame:
    """Add quality and toxicity probabilities and a `keep` flag to each row.

    `labels` has `doc_id`, plus `quality` and `toxic` values of 0, 1 or null. The text classifier is
    trained on at most `most_examples` labelled ids, sampled by hash; site statistics use all rows.
    The output columns are `quality`, `toxicity`, the `host_quality` and `path_quality` priors, and
    `keep`, which is true if neither defect probability exceeds `max_risk`. They overwrite input
    columns with the same names.

    Text is never truncated. Rows with null or blank text get quality 0, are not kept and are
    excluded from site statistics. Null hosts form one group, as do null paths within a host. Rows
    with null or duplicate ids are scored normally. Duplicate labels are resolved by majority vote,
    with ties and nulls treated as unlabelled. A defect without both positive and negative examples
    rejects no rows. Empty input produces empty output.
    """
    models = fit_label_models(
        _sample_examples(documents, labels, most_examples), list(DEFECT_CONDITIONS)
    )
    evidence_schema = ", ".join(f"{defect} double" for defect in DEFECT_CONDITIONS)
    rows = documents.select(
        F.struct("*").alias("row"),
        F.xxhash64(host).alias("host"),
        F.xxhash64(host, host.isNull(), path).alias("path"),
        F.ifnull(F.col("text").rlike(r"\S"), F.lit(False)).alias("has_text"),
        make_text_udf(partial(weigh_evidence, models), evidence_schema)("text").alias(
            "evidence"
        ),
    )

    # Give models with all-zero weights a negligible base rate, so their risk stays negligible.
    base_rates = [
        model.base_rate if model.weights.any() else _PROBABILITY_EPSILON
        for model in models
    ]
    defect_sums = [
        F.sum(_bayes_update(F.lit(rate), F.col("evidence")[defect])).alias(
            f"path_{defect}"
        )
        for defect, rate in zip(DEFECT_CONDITIONS, base_rates)
    ]
    size = F.count("*").alias("path_size")
    path_stats = settle(
        rows.where("has_text").groupBy("host", "path").agg(size, *defect_sums)
    )
    host_sums = [
        F.sum(f"path_{name}").alias(f"host_{name}")
        for name in ("size", *DEFECT_CONDITIONS)
    ]
    host_stats = path_stats.groupBy("host").agg(
        F.count("*").alias("host_paths"), *host_sums
    )
    site_stats = settle(lookup_join(path_stats, host_stats, ["host"]))

    risks = {}
    for defect, base_rate in zip(DEFECT_CONDITIONS, base_rates):
        rate, host_strength, path_strength = _estimate_priors(site_stats, defect)
        evidence = F.col("evidence")[defect]
        doc_risk = _bayes_update(F.lit(base_rate), evidence)
        host_risk = _leave_one_out_rate(
            "host", defect, doc_risk, F.lit(rate), host_strength
        )
        path_risk = _leave_one_out_rate(
            "path", defect, doc_risk, host_risk, path_strength
        )
        risks[defect] = [
            F.when(F.col("has_text"), risk)
            for risk in (host_risk, path_risk, _bayes_update(path_risk, evidence))
        ]

    (host_poor, path_poor, poor), toxic = risks["poor"], risks["toxic"][-1]
    return unpack_rows(
        rows.join(site_stats, ["host", "path"], "left"),
        quality=F.zeroifnull(1 - poor),
        toxicity=F.zeroifnull(toxic),
        host_quality=1 - host_poor,
        path_quality=1 - path_poor,
        keep=F.col("has_text") & (F.greatest(poor, toxic) <= max_risk),
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, most_examples: int
) -> DataFrame:
    """Sample distinct texts for up to `most_examples` labelled ids, with one column per defect."""
    votes = {
        name: F.avg(F.expr(rule).cast("int"))
        for name, rule in DEFECT_CONDITIONS.items()
    }
    sample = (
        labels.groupBy("doc_id")
        .agg(
            *[
                F.when(v != 0.5, v > 0.5).cast("int").alias(name)
                for name, v in votes.items()
            ]
        )
        .where(F.coalesce(*DEFECT_CONDITIONS).isNotNull())
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(most_examples)
    )
    texts = documents.select("doc_id", "text").where(F.col("text").rlike(r"\S"))
    labelled = texts.join(F.broadcast(sample), "doc_id").groupBy(
        "doc_id", *DEFECT_CONDITIONS
    )
    examples = labelled.agg(F.min("text").alias("text")).drop("doc_id").distinct()
    return settle(examples)


def _estimate_priors(site_stats: DataFrame, defect: str) -> tuple[float, float, float]:
    """Estimate the corpus-wide defect rate and the host and path prior strengths."""
    size = F.col("path_size").cast("double")
    host_size = F.col("host_size")
    path_rate = F.col(f"path_{defect}") / size
    host_rate = F.col(f"host_{defect}") / host_size
    moments = site_stats.agg(
        F.sum(size).alias("documents"),
        F.sum(f"path_{defect}").alias("defects"),
        F.count("*").alias("paths"),
        F.round(F.sum(1 / F.col("host_paths"))).alias("hosts"),
        F.sum(size * host_rate**2).alias("host_squares"),
        F.sum(size * host_size).alias("host_size_squares"),
        F.sum(size * (path_rate - host_rate) ** 2).alias("path_scatter"),
        F.sum(size * (1 - size / host_size)).alias("path_weight"),
    ).first()
    if not moments.paths:
        return _PROBABILITY_EPSILON, STRONGEST_PRIOR, STRONGEST_PRIOR
    rate = moments.defects / moments.documents
    host_sum_squares = moments.host_squares - moments.documents * rate**2
    host_weight = moments.documents - moments.host_size_squares / moments.documents
    path_dof = moments.paths - moments.hosts
    return (
        rate,
        _estimate_prior_strength(
            rate, host_sum_squares, moments.hosts - 1, host_weight
        ),
        _estimate_prior_strength(
            rate, moments.path_scatter, path_dof, moments.path_weight
        ),
    )


def _estimate_prior_strength(
    rate: float, sum_squares: float, dof: float, weight: float
) -> float:
    """Estimate prior strength from group variance beyond sampling noise (method of moments)."""
    variance = rate * (1 - rate)
    excess = sum_squares - dof * variance
    strength = variance * weight / excess - 1 if dof > 0 and excess > 0 else math.inf
    return min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR)


def _leave_one_out_rate(
    level: str, defect: str, doc_risk: Column, prior: Column, strength: float
) -> Column:
    """Return a group's posterior rate, excluding the current document to avoid double counting."""
    other_docs = F.col(f"{level}_size") - 1
    other_defects = F.col(f"{level}_{defect}") - doc_risk
    return (other_defects + strength * prior) / (other_docs + strength)


def _bayes_update(prior: Column, evidence: Column) -> Column:
    """Return the posterior probability, where `evidence` is a log-likelihood ratio."""
    odds_against = (
        1
        / F.least(
            F.greatest(prior, F.lit(_PROBABILITY_EPSILON)),
            F.lit(1 - _PROBABILITY_EPSILON),
        )
        - 1
    )
    return 1 / (1 + odds_against * F.exp(-evidence))
