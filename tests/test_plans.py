"""Test the physical plan properties that determine query scalability."""

import re

import pytest
from pyspark.sql import functions as F

from ledgermill.operators import joins, similarity
from ledgermill.operators.matching import unmatched, with_code
from ledgermill.operators.sheets import BLOCK_ROWS, SheetSplit
from ledgermill.plans import ledgers, reports, sheets, vouchers
from ledgermill.sources.tables import read_table
from tests.books import make_month_grid, sheet, make_invoice_line
from tests.support import get_executed_plan, collect_sorted_rows, settings


def get_largest_task_share(df):
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize("match", [with_code, unmatched])
def test_hot_key_uses_skew_join_when_archive_is_too_large_to_broadcast(spark, match):
    df = spark.range(90_000).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS party_name"
    )
    archive = spark.range(1000).selectExpr(
        "id AS entry_id", "string(id) AS party_code", "string(id) AS full_name"
    )
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, scaled_down_conf):
        assert "skew=true" in get_executed_plan(match(df, archive))


@pytest.mark.usefixtures("scattered")
def test_large_sheet_is_distributed_across_tasks(spark, books):
    line_count = 20 * BLOCK_ROWS
    header_rows = make_month_grid(ordinary=None)[:2]
    lines = spark.range(len(header_rows), len(header_rows) + line_count).selectExpr(
        "1L", "'4月'", "int(id)", "array(struct('甲' AS v, string(null) AS fill))"
    )
    header_df = read_table(
        spark, books.add("sheet_rows", sheet(1, header_rows)).path, "sheet_rows"
    )
    booked_lines = SheetSplit(header_df.union(lines)).booked_lines()
    assert booked_lines.count() == line_count
    assert get_largest_task_share(booked_lines) < 1 / 3


@pytest.mark.parametrize("plan", [reports.top_customers, vouchers.voucher_preview])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(plan(spark, sample_dir))
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        receivables_plan = get_executed_plan(
            ledgers.receivables_by_code(spark, sample_dir)
        )
        sections_plan = get_executed_plan(sheets.sheet_sections(spark, sample_dir))
    assert re.search(r"PushedFilters: \[.*In\(invoice_type", receivables_plan)
    assert "remark" not in receivables_plan and "NestedLoop" not in receivables_plan
    assert sections_plan.count("FileScan") == 1
    assert (
        "fill" not in sections_plan
        and "Join" not in sections_plan
        and "Window" not in sections_plan
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2, True), (1, False)])
def test_keys_are_broadcast_only_up_to_a_limit(spark, monkeypatch, limit, is_broadcast):
    monkeypatch.setattr(joins, "MOST_BROADCAST_KEYS", limit)
    filtered = joins.prefilter_by_keys(spark.range(9), spark.range(3, 6, 2), ["id"])
    assert ("Broadcast" in get_executed_plan(filtered)) == is_broadcast
    assert collect_sorted_rows(filtered) == (
        [(3,), (5,)] if is_broadcast else [(3,), (4,), (5,)]
    )


@pytest.mark.usefixtures("scattered")
def test_ranking_with_hot_key_reads_each_line_once(spark, books, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    books.add(
        "invoice_lines",
        [make_invoice_line(n, str(n), company_id=n % 2 * n) for n in range(60)],
    )
    lines = read_table(spark, books.path, "invoice_lines")
    monkeypatch.setattr(
        ledgers, "read_table", lambda *_: lines.mapInArrow(count_rows, lines.schema)
    )
    assert (
        len(collect_sorted_rows(ledgers.receivables_by_customer(spark, books.path)))
        == rows_read.value
        == 60
    )


def test_similar_names_are_partially_aggregated_before_shuffle(spark):
    similar_names = spark.createDataFrame(
        [
            (n, 0, f"北京{chr(0x8000 + n)}{chr(0x8800 + n)}科技有限公司")
            for n in range(2001)
        ],
        "entry_id bigint, frame bigint, name string",
    )
    query_names = similar_names.where("entry_id = 0").withColumnRenamed(
        "entry_id", "wanted_id"
    )
    pairs = similarity._match_deletion_variants(
        query_names, similar_names.where("entry_id > 0")
    )
    assert collect_sorted_rows(pairs) == [(0, 1)]
    assert re.search(
        r"Exchange hashpartitioning\(rest.*\n.*partial_min", get_executed_plan(pairs)
    )
