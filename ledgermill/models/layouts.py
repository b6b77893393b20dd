"""Recover invoice lines from sheets that cannot be split, using patterns learned from valid sheets.

Splitting fails on reworded or swapped section titles, and on late, padded or missing headers. Valid
sheets are used to learn which character bigrams identify each section's title, and the distribution
of cell shapes in each column. A failed sheet is then parsed top to bottom: a title starts a section,
and a table takes its column positions from a header if it has one in any form, or else from the
known layout that best fits its cells (naive Bayes). All observed layouts are kept, however rare. A
layout is a candidate only if it has had numbers in exactly the same columns as a row of the table.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.cells import cell_text, has_summary_keyword, parse_number
from ledgermill.functions.text import char_ngrams, clean_name, or_empty
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.ordering import OrderedGroups
from ledgermill.operators.sheets import (
    SheetSplit,
    column_positions,
    is_header,
    is_splittable,
    extract_line_columns,
)
from ledgermill.sources.results import ResultFolder
from ledgermill.sources.scratch import materialize
from ledgermill.vocabulary import AMOUNT_COLUMNS, LINE_HEADINGS

# A bigram identifies a section if it occurs in at least this fraction of the section's titles ...
MIN_BIGRAM_COVERAGE = 0.5
# ... and at least this fraction of the captions containing it are titles of that section.
MIN_BIGRAM_PRECISION = 0.8
# Smoothing probability for a cell shape that was never seen in a column.
UNSEEN_SHAPE_PROB = 1e-4
# Score bonus for a row where net + tax = gross, since shapes cannot distinguish these columns.
BALANCED_ROW_WEIGHT = 25.0
# Placeholder for non-standard headers, whose wording does not affect the layout.
OTHER_HEADER = "*"


def recover_sheets(split: SheetSplit, results: ResultFolder) -> None:
    """Publish the unmarked lines of sheets that could not be split as `recovered_lines`.

    `invoice_type` is null if no title precedes the line. `columns_from` is 'header' or
    'learned_layout'. As in `SheetSplit`, a subtotal ends the sheet's last section.

    `unrecovered_sheets` lists sheets with `unread_rows` that match no layout ('no_known_layout')
    and sheets that contain no invoice lines ('no_lines').
    """
    sheet_key = list(split.sheet)
    party_name = F.col("party_name")
    is_line = (
        party_name.isNotNull()
        & ~has_summary_keyword(party_name)
        & F.coalesce(*AMOUNT_COLUMNS).isNotNull()
    )
    with results.publish() as run:
        failed_sheets = split.outline.where(~is_splittable()).select(
            *sheet_key, "status"
        )
        columns = [
            *sheet_key,
            "row_idx",
            "invoice_type",
            *LINE_HEADINGS,
            "columns_from",
        ]
        rows = materialize(
            extract_line_columns(_rows_with_positions(split, failed_sheets)).select(
                columns
            )
        )
        run.replace("recovered_lines", rows.where(is_line))
        unparsed_count = F.count_if(
            F.col("row_idx").isNotNull() & F.col("columns_from").isNull()
        )
        reason = F.when(unparsed_count > 0, "no_known_layout").when(
            F.count_if(is_line) == 0, "no_lines"
        )
        outcomes = (
            rows.unionByName(failed_sheets, allowMissingColumns=True)
            .groupBy(*sheet_key)
            .agg(F.max("status"), reason, unparsed_count)
            .toDF(*sheet_key, "status", "reason", "unread_rows")
        )
        run.replace("unrecovered_sheets", outcomes.where("reason is not null"))


def _rows_with_positions(split: SheetSplit, failed_sheets: DataFrame) -> DataFrame:
    """Return failed sheets' unmarked rows that contain a number, with column `positions` if known."""
    sheet_key = list(split.sheet)
    table_key = [*split.sheet, "table_row"]
    rows = materialize(lookup_join(split.rows, failed_sheets, sheet_key, "left_semi"))
    titles = _find_titles(rows, learn_title_bigrams(split), sheet_key)
    rows_with_titles = rows.join(titles, [*sheet_key, "row_idx"], "left")
    unmarked_rows = _assign_rows_to_tables(rows_with_titles, sheet_key).where(
        ~split.colour_rule.is_marked()
    )
    table_rows = materialize(
        unmarked_rows.withColumn("texts", F.col("cells.v")).drop("cells")
    )

    rows_with_header = table_rows.where("positions is not null").withColumn(
        "columns_from", F.lit("header")
    )
    headerless_rows = table_rows.where("positions is null").drop("positions")
    if headerless_rows.isEmpty():
        return rows_with_header
    inferred_rows = lookup_join(
        headerless_rows, _infer_layouts(headerless_rows, split, table_key), table_key
    )
    source = F.when(F.col("positions").isNotNull(), "learned_layout")
    return rows_with_header.unionByName(
        inferred_rows.withColumn("columns_from", source)
    )


def learn_title_bigrams(split: SheetSplit) -> DataFrame:
    """Find the bigrams (`gram`) that distinguish each `invoice_type`'s titles from other captions."""
    sheet_key = list(split.sheet)
    section_starts = split.sections().select(
        *sheet_key, F.col("start_row").alias("row_idx"), "invoice_type"
    )
    valid_sheets = split.outline.where(is_splittable()).select(*sheet_key)
    captions = materialize(
        lookup_join(
            _extract_captions(split.rows, sheet_key),
            valid_sheets,
            sheet_key,
            "left_semi",
        )
        .join(section_starts, [*sheet_key, "row_idx"], "left")
        .groupBy("caption", "invoice_type")
        .count()
    )
    totals_by_type = captions.groupBy("invoice_type").agg(
        F.sum("count").alias("titles")
    )
    hits = F.col("hits")
    return (
        captions.withColumn("gram", F.explode(char_ngrams(F.col("caption"), 2)))
        .groupBy("gram", "invoice_type")
        .agg(F.sum("count").alias("hits"))
        .withColumn("all_hits", F.sum(hits).over(Window.partitionBy("gram")))
        .join(F.broadcast(totals_by_type), "invoice_type")
        .where(hits >= F.col("titles") * MIN_BIGRAM_COVERAGE)
        .where(hits >= F.col("all_hits") * MIN_BIGRAM_PRECISION)
        .select("gram", "invoice_type")
    )


def learn_layouts(split: SheetSplit) -> DataFrame:
    """Count lines by layout (`headings`) and row `signature`."""
    return (
        split.lines()
        .groupBy(_normalised_headers().alias("headings"), _row_signature())
        .count()
    )


def learn_shape_weights(split: SheetSplit) -> DataFrame:
    """Compute the `weight` of each cell `shape` under each `heading`.

    Non-standard columns are included, so an extra column matches a layout that has one instead of
    being mistaken for a standard column.
    """
    shape_prob = F.col("count") / F.sum("count").over(Window.partitionBy("heading"))
    return (
        split.lines()
        .withColumn("headings", _normalised_headers())
        .select("headings", F.posexplode("texts").alias("position", "text"))
        .where(F.col("text") != "")
        .withColumn("heading", F.get("headings", "position"))
        .groupBy("heading", _cell_shape(F.col("text")).alias("shape"))
        .count()
        .select(
            "heading", "shape", F.log1p(shape_prob / UNSEEN_SHAPE_PROB).alias("weight")
        )
    )


def _extract_captions(rows: DataFrame, sheet_key: list[str]) -> DataFrame:
    """Select rows with exactly one non-empty cell and return its cleaned text as `caption`."""
    return rows.where(F.array_size(_non_empty_texts()) == 1).select(
        *sheet_key, "row_idx", clean_name(F.get(_non_empty_texts(), 0)).alias("caption")
    )


def _find_titles(
    rows: DataFrame, title_bigrams: DataFrame, sheet_key: list[str]
) -> DataFrame:
    """Find captions containing a title bigram and set `title_of` to the most-matched section."""
    bigram = F.explode(char_ngrams(F.col("caption"), 2))
    caption_bigrams = _extract_captions(rows, sheet_key).withColumn("gram", bigram)
    return (
        lookup_join(caption_bigrams, title_bigrams, ["gram"], "inner")
        .groupBy(*sheet_key, "row_idx")
        .agg(F.mode("invoice_type", deterministic=True).alias("title_of"))
    )


def _assign_rows_to_tables(rows: DataFrame, sheet_key: list[str]) -> DataFrame:
    """Return rows that contain a number, with their section, table start row and `positions`."""
    row_idx = F.col("row_idx")
    texts = F.transform("cells.v", lambda text: clean_name(or_empty(text)))
    tagged_rows = rows.withColumns(
        {
            "as_title": F.when(
                F.col("title_of").isNotNull(), F.struct(row_idx, "title_of")
            ),
            "as_header": F.when(
                is_header(texts), F.struct(row_idx, texts.alias("texts"))
            ),
            "as_subtotal": F.when(has_summary_keyword(cell_text(0)), row_idx),
        }
    )
    rows_with_context = (
        OrderedGroups.of(tagged_rows, sheet_key, ["row_idx"], sized_by=rows)
        .running_max("title", F.col("as_title"))
        .running_max("header", F.col("as_header"))
        .running_max("subtotal_row", F.col("as_subtotal"))
        .following_min("next_title_row", F.col("as_title.row_idx"))
        .rows.withColumn(
            "table_row", F.greatest("title.row_idx", "header.row_idx", F.lit(-1))
        )
    )
    in_last_section = F.col("title").isNotNull() & F.col("next_title_row").isNull()
    section_ended = (
        in_last_section & (F.col("subtotal_row") > F.col("table_row"))
    ).eqNullSafe(True)
    has_header = F.col("header.row_idx") == F.col("table_row")
    has_number = F.exists("cells.v", lambda text: parse_number(text).isNotNull())
    return rows_with_context.where(has_number & ~section_ended).select(
        *sheet_key,
        "row_idx",
        "cells",
        "table_row",
        F.col("title.title_of").alias("invoice_type"),
        F.when(has_header, column_positions("header.texts")).alias("positions"),
    )


def _infer_layouts(
    rows: DataFrame, split: SheetSplit, table_key: list[str]
) -> DataFrame:
    """Return the `positions` of each table's best layout, using layout frequency only as a prior."""
    signatures = rows.select(*table_key, _row_signature()).distinct()
    candidates = materialize(
        lookup_join(signatures, learn_layouts(split), ["signature"], "inner")
        .groupBy(*table_key, "headings")
        .agg(F.log(F.sum("count")).alias("weight"))
        .withColumn("positions", column_positions("headings"))
    )
    candidate_rows = lookup_join(rows, candidates.drop("weight"), table_key, "inner")
    cells = (
        candidate_rows.select(
            *table_key, "headings", F.posexplode("texts").alias("position", "text")
        )
        .where(F.col("text") != "")
        .withColumns(
            {
                "heading": F.get("headings", "position"),
                "shape": _cell_shape(F.col("text")),
            }
        )
    )
    gross, net, tax = map(F.col, AMOUNT_COLUMNS)
    balanced_rows = extract_line_columns(candidate_rows).where(
        (gross == net + tax) & (F.abs(tax) < F.abs(net))
    )
    score_terms = [
        candidates,
        lookup_join(cells, learn_shape_weights(split), ["heading", "shape"], "inner"),
        balanced_rows.withColumn("weight", F.lit(BALANCED_ROW_WEIGHT)),
    ]
    return (
        reduce(
            DataFrame.union,
            [df.select(*table_key, "headings", "weight") for df in score_terms],
        )
        .groupBy(*table_key, "headings")
        .agg(F.struct(F.round(F.sum("weight"), 6), "headings").alias("fit"))
        .groupBy(*table_key)
        .agg(F.max("fit").alias("best"))
        .select(*table_key, column_positions("best.headings").alias("positions"))
    )


def _normalised_headers() -> Column:
    known_headers = ["", *LINE_HEADINGS.values()]
    return F.transform(
        "headings",
        lambda text: F.when(text.isin(known_headers), text).otherwise(OTHER_HEADER),
    )


def _row_signature() -> Column:
    """Encode which cells of a row start with a number, e.g. '_999999' for a standard line."""
    flags = F.transform(
        "texts", lambda text: F.when(text.rlike(r"\A-?[0-9]"), "9").otherwise("_")
    )
    return F.rtrim(F.array_join(flags, ""), F.lit("_")).alias("signature")


def _cell_shape(text: Column) -> Column:
    """Return a cell's type and length bucket, e.g. 'decimal 5' for '1234.50'."""
    cell_type = (
        F.when(text.rlike(r"\A-?[0-9]+\z"), "integer")
        .when(text.rlike(r"\A-?[0-9]+\.[0-9]+\z"), "decimal")
        .when(text.rlike(r"\A[0-9]{1,4}[-/.年月][0-9]{1,2}[-/.月日]"), "date")
        .when(text.rlike("[0-9]{6}"), "numbers")
        .otherwise("words")
    )
    return F.concat_ws(" ", cell_type, F.floor(F.log2(F.length(text)) * 2))


def _non_empty_texts() -> Column:
    return F.array_remove(F.array_compact("cells.v"), "")
