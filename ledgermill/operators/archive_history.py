"""Archive versioning and point-in-time lookups, based on a change log of stored entries and edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.lines import is_sales_line
from ledgermill.functions.text import or_empty
from ledgermill.operators.archives import (
    with_party_kind,
    edits_as_changes,
    entries_as_changes,
    last_source,
)
from ledgermill.operators.intervals import least_in_force
from ledgermill.operators.joins import lookup_join, prefilter_by_keys
from ledgermill.operators.matching import explode_aliases
from ledgermill.operators.ordering import OrderedGroups, as_of_join
from ledgermill.sources.scratch import materialize
from ledgermill.vocabulary import ARCHIVE_ENTRY_KEY, CUSTOMER, NAME_FIELDS


def edit_outcomes(archives: DataFrame, edits: DataFrame) -> DataFrame:
    """Classify each edit as 'added', 'updated', 'deleted' or 'not_found' (no entry to delete)."""
    is_upsert = F.col("names").isNotNull()
    existed = F.col("previous.names").isNotNull()
    outcome = (
        F.when(is_upsert & existed, "updated")
        .when(is_upsert, "added")
        .when(existed, "deleted")
        .otherwise("not_found")
    )
    return (
        _order_changes_by_code(_build_change_log(archives, edits))
        .rows.where(F.col("version.time").isNotNull())
        .select(last_source("edit_id"), *ARCHIVE_ENTRY_KEY, outcome.alias("outcome"))
    )


def build_entry_versions(archives: DataFrame, edits: DataFrame) -> DataFrame:
    """Build each entry's numbered versions with their validity intervals (SCD Type 2).

    No-op edits create no version. `added_in` gives the insertion order: it is unchanged by
    updates, and moves to the end when an entry is reinserted after a delete.
    """
    return _build_versions(_build_change_log(archives, edits))


def match_codes_at_load_time(
    invoice_lines: DataFrame, customers: DataFrame, edits: DataFrame
) -> DataFrame:
    """Look up each sales line's customer code in the archive as of the line's `loaded_at`."""
    change_log = _build_change_log(
        with_party_kind(customers, CUSTOMER),
        edits.where(F.col("party_kind") == CUSTOMER),
    )
    lines = invoice_lines.where(is_sales_line()).select(
        "line_id", "party_name", "loaded_at"
    )
    lines_with_codes = _join_customer_code_as_of(
        lines,
        "loaded_at",
        _build_alias_intervals(materialize(_build_versions(change_log))),
    )
    return lines_with_codes.select(
        "line_id", or_empty("customer_code").alias("customer_code")
    )


def with_code_as_of(rows: DataFrame, time_col: str, change_log: DataFrame) -> DataFrame:
    """Add the `customer_code` matching each row's `party_name` as of `time_col`, or null.

    To keep small inputs cheap, only entries that ever had one of the input names are replayed,
    and only the alias intervals for those names are resolved.
    """
    join_key = ["party_name"]
    names = materialize(rows.select(join_key).distinct())
    candidate_codes = (
        prefilter_by_keys(explode_aliases(change_log), names, join_key)
        .select("party_code")
        .distinct()
    )
    relevant_changes = prefilter_by_keys(
        change_log, materialize(candidate_codes), ["party_code"]
    )
    alias_intervals = lookup_join(
        _build_alias_intervals(_build_versions(materialize(relevant_changes))),
        names,
        join_key,
        "left_semi",
    )
    return _join_customer_code_as_of(rows, time_col, materialize(alias_intervals))


def _build_alias_intervals(versions: DataFrame) -> DataFrame:
    """Return each version's aliases with their validity interval and `owner` (sorts oldest first)."""
    owner = F.struct("added_in", "party_code").alias("owner")
    return explode_aliases(versions).select(
        "party_name", "valid_from", "valid_to", owner
    )


def _join_customer_code_as_of(
    rows: DataFrame, time_col: str, alias_intervals: DataFrame
) -> DataFrame:
    code_timeline = least_in_force(alias_intervals, "party_name", "owner").selectExpr(
        "party_name", f"time AS {time_col}", "step", "owner.party_code AS customer_code"
    )
    return as_of_join(rows, code_timeline, "party_name", time_col, "customer_code")


def _build_change_log(archives: DataFrame, edits: DataFrame) -> DataFrame:
    return entries_as_changes(archives).unionByName(edits_as_changes(edits.distinct()))


def _build_versions(change_log: DataFrame) -> DataFrame:
    names = F.col("names")
    previous_names = F.col("previous.names")
    return (
        _order_changes_by_code(change_log)
        .where(~names.eqNullSafe(previous_names))
        .running_sum("version_no", names.isNotNull().cast("int"))
        .running_max("added_in", F.when(previous_names.isNull(), F.col("version")))
        .following_min("valid_to", F.col("version.time"), include_own=False)
        .rows.where(names.isNotNull())
        .select(
            *ARCHIVE_ENTRY_KEY,
            "version_no",
            "names.*",
            F.col("version.time").alias("valid_from"),
            "valid_to",
            "added_in",
        )
    )


def _order_changes_by_code(change_log: DataFrame) -> OrderedGroups:
    """Order each code's changes by version, with the resulting `names` and the `previous` state."""
    names = F.struct(*[or_empty(field).alias(field) for field in NAME_FIELDS])
    events = change_log.select(
        *ARCHIVE_ENTRY_KEY,
        "version",
        F.when(~F.col("is_deleted"), names).alias("names"),
    )
    ordered_events = OrderedGroups.of(
        events, ARCHIVE_ENTRY_KEY, ["version"], sized_by=change_log
    )
    return ordered_events.running_max(
        "previous", F.struct("version", "names"), include_own=False
    )
