"""Test model quality on held-out data and check for data leakage."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgermill.models.revenue import FIRST_FORECAST_MONTH, forecast_revenue
from ledgermill.plans import predictions
from ledgermill.plans.party_links import ultimate_parent
from ledgermill.plans.sheets_sql import INVOICE_SPLIT
from ledgermill.sources.tables import read_table
from tests.books import (
    HEADER,
    YELLOW,
    make_month_grid,
    sheet,
    make_invoice_line,
    read_stored_rows,
    make_sheet_line,
)
from tests.support import collect_sorted_rows, run_sql


def area_under_roc(labelled_scores):
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly."""
    positives = [score for label, score in labelled_scores if label == 1]
    negatives = [score for label, score in labelled_scores if label == 0]
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant / (len(positives) * len(negatives))


def collect_scores(df, *key_columns):
    return [row[-1] for row in collect_sorted_rows(df, *key_columns, "score")]


def test_name_model_meets_auc_threshold_without_leakage(
    spark, sample_dir, books, results
):
    scored = predictions.name_match_model(spark, sample_dir, results.path)
    reviews = read_stored_rows(sample_dir, "match_reviews")
    labels = {row["review_id"]: row["same_party"] for row in reviews}
    held_out = collect_sorted_rows(scored.where("held_out"), "review_id", "score")
    auc = area_under_roc([(labels[review_id], score) for review_id, score in held_out])
    assert auc > 0.9
    assert results.read("model_quality").first().area_under_roc == pytest.approx(
        auc, abs=0.01
    )

    undecided = predictions.score_undecided_matches(spark, sample_dir, results.path)
    expected = scored.join(undecided, "review_id", "left_semi")
    assert (
        collect_scores(undecided, "review_id")
        == collect_scores(expected, "review_id")
        != []
    )

    for row in reviews:
        if row["reviewed_at"] >= datetime(2026, 7, 1):
            row["same_party"] = 1
    books.add("match_reviews", reviews)
    books.add("customer_archive", read_stored_rows(sample_dir, "customer_archive"))
    relabelled = predictions.name_match_model(spark, books.path)
    assert collect_scores(relabelled, "review_id") == pytest.approx(
        collect_scores(scored, "review_id")
    )


def test_colour_model_meets_auc_threshold_without_leakage(
    spark, sample_dir, books, results
):
    scored = predictions.colour_mark_model(spark, sample_dir, results.path)
    auc = area_under_roc(
        collect_sorted_rows(scored.where("held_out"), "marked", "score")
    )
    assert auc > 0.7
    assert results.read("model_quality").first().area_under_roc == pytest.approx(
        auc, abs=0.01
    )

    line_key = ("upload_id", "sheet_name", "row_idx")
    missing_marks = predictions.find_forgotten_marks(spark, sample_dir, results.path)
    expected = scored.where("score >= 0.5 and not marked")
    assert (
        collect_sorted_rows(missing_marks, *line_key)
        == collect_sorted_rows(expected, *line_key)
        != []
    )

    held_out_ids = {
        upload_id
        for (upload_id,) in collect_sorted_rows(scored.where("held_out"), "upload_id")
    }
    rows = read_stored_rows(sample_dir, "sheet_rows")
    for row in rows:
        if row["upload_id"] in held_out_ids:
            for cell in filter(None, row["cells"] or []):
                cell["fill"] = YELLOW
    books.add("sheet_rows", rows).add(
        "uploads", read_stored_rows(sample_dir, "uploads")
    )
    recoloured = predictions.colour_mark_model(spark, books.path)
    assert collect_scores(recoloured, *line_key) == pytest.approx(
        collect_scores(scored, *line_key)
    )


@pytest.mark.parametrize(
    "plan", [predictions.name_match_model, predictions.colour_mark_model]
)
def test_scores_are_valid_probabilities_on_edge_case_data(spark, odd_dir, plan):
    # Scoring must still work after a graph query leaves the session unserializable.
    ultimate_parent(spark, odd_dir)
    scores = collect_scores(plan(spark, odd_dir))
    assert scores and all(0 <= score <= 1 for score in scores)


def test_forecast_beats_company_mean_baseline_without_leakage(
    spark, sample_dir, results
):
    forecast = predictions.revenue_forecast(spark, sample_dir, results.path)
    metrics = results.read("forecast_error").first()
    observed = collect_sorted_rows(
        forecast.where("actual_net is not null"), "actual_net", "forecast_net"
    )
    absolute_errors = [abs(float(actual) - predicted) for actual, predicted in observed]
    assert metrics.forecast_error == pytest.approx(sum(absolute_errors))
    assert metrics.forecast_error < metrics.company_mean_error

    lines = read_table(spark, sample_dir, "invoice_lines")
    history = lines.where(F.col("acct_month") < FIRST_FORECAST_MONTH)
    full_data_forecasts, history_only_forecasts = (
        collect_scores(
            df.withColumnRenamed("forecast_net", "score"), "company_id", "acct_month"
        )
        for df in (forecast, forecast_revenue(history, FIRST_FORECAST_MONTH))
    )
    assert history_only_forecasts == pytest.approx(full_data_forecasts)


def test_every_company_with_past_sales_gets_a_finite_forecast(spark, books):
    lines = [
        make_invoice_line(1, "甲", -500, company_id=1),
        make_invoice_line(2, "甲", company_id=2, net_amount=None),
        make_invoice_line(3, "甲", company_id=3, acct_month=date(1000, 1, 1)),
        make_invoice_line(4, "合计", company_id=4),
        make_invoice_line(5, "甲", company_id=5, acct_month=FIRST_FORECAST_MONTH),
    ]
    forecast = predictions.revenue_forecast(
        spark, books.add("invoice_lines", lines).path
    )
    assert (
        collect_sorted_rows(forecast, "company_id")
        == [(1,)] * 3 + [(2,)] * 3 + [(3,)] * 3
    )
    assert all(
        math.isfinite(value)
        for (value,) in collect_sorted_rows(forecast, "forecast_net")
    )


def test_recovers_lines_from_sheets_without_markers_or_headers(
    spark, sample_dir, books
):
    # Corrupt every fourth upload and hold out its original lines as ground truth.
    rows = []
    for row in read_stored_rows(sample_dir, "sheet_rows"):
        texts = [cell and cell["v"] or "" for cell in row["cells"] or [None]]
        if row["upload_id"] % 4 == 0 and "单位名称" in map(str.strip, texts):
            continue
        if row["upload_id"] % 4 == 0 and "本月" in texts[0]:
            row["cells"][0]["v"] = (
                texts[0].replace("本月开出", "").replace("本月收到", "") + "一览"
            )
        rows.append(row)
    books.add("sheet_rows", rows)

    ground_truth = run_sql(
        f"SELECT * FROM ({INVOICE_SPLIT}) WHERE upload_id % 4 = 0", sample_dir
    )
    expected = {tuple(row.values()) for row in ground_truth.to_pylist()}
    held_out_sheets = {line[:2] for line in expected}
    recovered = collect_sorted_rows(
        predictions.sheet_layout_recovery(spark, books.path), *ground_truth.schema.names
    )
    actual = {line for line in recovered if line[:2] in held_out_sheets}
    assert len(actual & expected) > 0.9 * max(len(actual), len(expected))


def test_parses_swapped_sections_and_offset_or_padded_headers(spark, books):
    swapped_grid = [
        make_sheet_line("untitled"),
        *make_month_grid(
            None, [make_sheet_line("ordinary"), make_sheet_line("marked", fill=YELLOW)]
        ),
        ["本月开出专票"],
        *[["单位：元"]] * 6,
        [f" {heading}" for heading in reversed(HEADER)],
        list(reversed(make_sheet_line("special"))),
        ["合计"],
        list(reversed(make_sheet_line("below the end"))),
    ]
    books.add(
        "sheet_rows",
        sheet(1, make_month_grid([make_sheet_line("甲公司")])) + sheet(2, swapped_grid),
    )
    lines = predictions.sheet_layout_recovery(spark, books.path)
    assert collect_sorted_rows(
        lines, "party_name", "invoice_type", "net_amount", "columns_from"
    ) == [
        ("ordinary", "普票", 100, "header"),
        ("special", "专票", 100, "header"),
        ("untitled", None, 100, "learned_layout"),
    ]


def test_recovers_layout_seen_once_among_thousands_of_examples(spark, books, results):
    def reorder_columns(line):
        return [line[i] for i in (0, 1, 2, 3, 5, 6, 4, 7)]

    training_grid = [
        ["本月开出专票"],
        reorder_columns(HEADER),
        reorder_columns(make_sheet_line("甲公司")),
    ]
    headerless_grid = [
        ["本月开出专票"],
        reorder_columns(make_sheet_line("乙公司", 200)),
        reorder_columns(make_sheet_line("丙公司")),
    ]
    unknown_grid = [["本月开出专票"], ["1", "丁公司", "7.00"]]
    for upload_id, grid in enumerate(
        [training_grid, headerless_grid, unknown_grid, [["说明"]]], start=1
    ):
        books.add("sheet_rows", sheet(upload_id, grid))
    standard_grid = make_month_grid(
        [make_sheet_line("戊公司")], [make_sheet_line("己公司")]
    )

    for extra_ids in (range(0), range(10, 1510)):
        books.add(
            "sheet_rows",
            [row for upload_id in extra_ids for row in sheet(upload_id, standard_grid)],
        )
        lines = predictions.sheet_layout_recovery(spark, books.path, results.path)
        assert collect_sorted_rows(lines, "net_amount", "gross_total") == [
            (100, 113),
            (200, 226),
        ]
        assert collect_sorted_rows(
            results.read("unrecovered_sheets").drop("sheet_name")
        ) == [
            (3, "no_header", "no_known_layout", 1),
            (4, "no_sections", "no_lines", 0),
        ]
