"""Read the customer and supplier archives and merge imports and edits into them.

Imports and edits are both normalized to *changes*: an entry's key, its three name fields,
`is_deleted` and a `version` (time, source, import or edit id, position) that defines their order.
An archive's *state* tracks the latest version of each entry and retains deleted entries as
tombstones, so late-arriving and duplicate changes are safe to apply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.money import sum_counts, null_to_zero
from ledgermill.functions.periods import month_sequence, month_start
from ledgermill.functions.text import (
    char_ngrams,
    or_empty,
    strip_white_space,
    map_lookup,
)
from ledgermill.operators.joins import lookup_join, prefilter_by_keys
from ledgermill.operators.ordering import number_rows
from ledgermill.vocabulary import ARCHIVE_ENTRY_KEY, CUSTOMER, NAME_FIELDS, SUPPLIER

# Change sources, in the order they are applied when timestamps tie.
SOURCES = STORED, FILE, ROW, EDIT = "stored", "file", "row", "edit"
CHANGE_COLUMNS = (*ARCHIVE_ENTRY_KEY, *NAME_FIELDS, "is_deleted", "version")

FEW_SEARCH_TERMS = 256
SEARCH_ANCHOR_LENGTH = 2


def union_archives(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Union both archives with a `party_kind` column; suppliers get a null `parent_name`."""
    return with_party_kind(customers, CUSTOMER).unionByName(
        with_party_kind(suppliers, SUPPLIER)
    )


def with_party_kind(archive: DataFrame, kind: str) -> DataFrame:
    """Convert a single archive to the output schema of `union_archives`."""
    parent_name = (
        F.col("parent_name") if kind == CUSTOMER else F.lit(None).cast("string")
    )
    return archive.withColumns(
        {"party_kind": F.lit(kind), "parent_name": parent_name}
    ).select(*ARCHIVE_ENTRY_KEY, "entry_id", *NAME_FIELDS)


def look_up_codes(codes: DataFrame, archives: DataFrame) -> DataFrame:
    """Return each distinct requested `party_kind` and `party_code` with its entry, if any."""
    return (
        codes.select(*ARCHIVE_ENTRY_KEY)
        .distinct()
        .join(archives, list(ARCHIVE_ENTRY_KEY), "left")
        .select(
            *ARCHIVE_ENTRY_KEY,
            F.col("entry_id").isNotNull().alias("is_stored"),
            "entry_id",
            *NAME_FIELDS,
        )
    )


def search_entries(terms: DataFrame, archives: DataFrame) -> DataFrame:
    """Find the entries whose concatenated code and names contain each term, ignoring case.

    A small set of terms is broadcast and matched in one pass over the entries. For larger sets,
    an equi-join of term prefixes to entry n-grams selects the candidates first.
    """
    should_broadcast = terms.count() <= FEW_SEARCH_TERMS
    anchor_length = 0 if should_broadcast else SEARCH_ANCHOR_LENGTH
    text = F.col("text")
    ngrams = [char_ngrams(text, size) for size in range(1, anchor_length + 1)]
    anchors = F.array_distinct(F.concat(F.lit([""]), *ngrams))
    entries = archives.withColumn(
        "text", F.lower(F.concat_ws("", "party_code", *NAME_FIELDS))
    ).select(
        *ARCHIVE_ENTRY_KEY, *NAME_FIELDS, "text", F.explode(anchors).alias("anchor")
    )
    search_terms = terms.withColumn("term", F.lower("term")).withColumn(
        "anchor", F.substring("term", 1, anchor_length)
    )
    return (
        entries.join(
            F.broadcast(search_terms) if should_broadcast else search_terms,
            ["party_kind", "anchor"],
        )
        .where(text.contains(F.col("term")))
        .select("term_id", *ARCHIVE_ENTRY_KEY, *NAME_FIELDS)
    )


def clean_records(
    records: DataFrame, source: str, source_id_col: str, position_col: str
) -> DataFrame:
    """Convert import records to trimmed changes, with a `reject_reason` if code or name is empty.

    `source_id_col` and `position_col` break ties between records received at the same time.
    """
    trimmed = records.withColumns(
        {name: strip_white_space(name) for name in ("party_code", *NAME_FIELDS)}
    )
    reason = F.when(F.col("party_code") == "", "no_code").when(
        F.col("full_name") == "", "no_name"
    )
    return trimmed.withColumns(
        {
            "parent_name": _null_unless_customer(F.col("parent_name")),
            "is_deleted": F.lit(False),
            "version": build_version_key(
                F.col("received_at"), source, F.col(source_id_col), F.col(position_col)
            ),
            "reject_reason": reason,
        }
    )


def clean_import_rows(import_rows: DataFrame) -> DataFrame:
    """Apply `clean_records` to imports delivered row by row."""
    return clean_records(import_rows, ROW, "batch_id", "row_no")


def is_valid_record() -> Column:
    """Return a predicate for cleaned import records that passed validation."""
    return F.col("reject_reason").isNull()


def edits_as_changes(edits: DataFrame) -> DataFrame:
    """Convert archive form saves and deletes to changes, without trimming or validation."""
    return edits.select(
        *ARCHIVE_ENTRY_KEY,
        "full_name",
        or_empty("short_name").alias("short_name"),
        _null_unless_customer(or_empty("parent_name")).alias("parent_name"),
        (F.col("edit_kind") == "delete").alias("is_deleted"),
        _edit_version().alias("version"),
    )


def entries_as_changes(archives: DataFrame) -> DataFrame:
    """Convert stored entries to changes with a null timestamp, so they sort before all others."""
    version = build_version_key(F.lit(None), STORED, F.col("entry_id"), F.lit(0))
    return archives.select(
        *ARCHIVE_ENTRY_KEY,
        *NAME_FIELDS,
        F.lit(False).alias("is_deleted"),
        version.alias("version"),
    )


def flag_superseded_edits(edits: DataFrame, state: DataFrame) -> DataFrame:
    """Add `superseded`: whether the state already holds a newer change to the edit's entry."""
    versions = prefilter_by_keys(state, edits, ARCHIVE_ENTRY_KEY).select(
        *ARCHIVE_ENTRY_KEY, "version"
    )
    superseded = (
        (F.col("version") > _edit_version()).eqNullSafe(True).alias("superseded")
    )
    return lookup_join(edits, versions, ARCHIVE_ENTRY_KEY).select(
        *edits.columns, superseded
    )


def build_version_key(
    timestamp: Column, source: str, source_id: Column, position: Column
) -> Column:
    """Build the sort key that defines the order in which changes are applied."""
    return F.struct(
        timestamp.cast("timestamp_ntz").alias("time"),
        F.lit(SOURCES.index(source)).alias("source"),
        source_id.alias("source_id"),
        position.cast("bigint").alias("position"),
    )


def build_initial_state(archives: DataFrame) -> DataFrame:
    """Build the archive state before any changes are applied."""
    null_version = F.lit(None).cast(
        "struct<time: timestamp_ntz, source: int, source_id: long, position: long>"
    )
    return archives.withColumns(
        {
            "is_original": F.lit(True),
            "is_deleted": F.lit(False),
            "version": null_version,
        }
    )


def get_active_entries(state: DataFrame) -> DataFrame:
    """Return the state with tombstones filtered out."""
    return state.where(~F.col("is_deleted")).drop("is_deleted")


def last_source(alias: str) -> Column:
    """Return the id of the import or edit that last changed an entry, or null if none has."""
    return F.col("version.source_id").alias(alias)


def rank_entries_for_matching(entries: DataFrame) -> DataFrame:
    """Return state entries with their per-archive `entry_rank` and their `last_source`."""
    source = F.lit(list(SOURCES))[null_to_zero("version.source")].alias("last_source")
    ranked = number_rows(entries, ["party_kind"], ["entry_id"], "entry_rank")
    return ranked.select(*ARCHIVE_ENTRY_KEY, *NAME_FIELDS, "entry_rank", source)


def last_entry_ids(entries: DataFrame) -> DataFrame:
    """Return the maximum `entry_id` per `party_kind` (at most two rows)."""
    return entries.groupBy("party_kind").agg(F.max("entry_id").alias("entry_id"))


def changed_entries(
    touched: DataFrame, changes: DataFrame, last_ids: DataFrame
) -> DataFrame:
    """Return the new state of each entry whose latest change is newer than its stored version.

    Only the affected state rows (`touched`) and the full state's `last_entry_ids` are required.
    Matching prefers low entry ids, so ids must reflect insertion order: an updated entry keeps its
    id, while new codes and codes reinserted after a delete are appended in order of their first
    save.
    """
    return _compute_changed_entries(touched, changes, _max_entry_id(last_ids))


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the changes into the state and return the full updated state."""
    changed = _compute_changed_entries(state, changes, _max_entry_id(state))
    return state.join(changed, list(ARCHIVE_ENTRY_KEY), "left_anti").unionByName(
        changed
    )


def customers_after_import(customers: DataFrame, import_rows: DataFrame) -> DataFrame:
    """Return the customer archive with the valid customer import rows upserted."""
    changes = clean_import_rows(import_rows.where(F.col("party_kind") == CUSTOMER))
    state = build_initial_state(with_party_kind(customers, CUSTOMER))
    return apply_changes(state, changes.where(is_valid_record())).select(
        *customers.columns
    )


def count_imports(
    records: DataFrame, archives: DataFrame, import_key: Sequence[str]
) -> DataFrame:
    """Count the inserted, updated and rejected records per import."""
    inserts = _get_first_records_for_new_codes(records, archives, import_key)
    insert_count = F.count("is_new")
    return (
        records.select(*import_key, is_valid_record().alias("is_valid"))
        .unionByName(
            inserts.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*import_key)
        .agg(
            insert_count.alias("imported"),
            (F.count_if("is_valid") - insert_count).alias("updated"),
            F.count_if(~F.col("is_valid")).alias("rejected"),
        )
    )


def compute_monthly_growth(records: DataFrame, archives: DataFrame) -> DataFrame:
    """Count each archive's new and total codes per month, from the first import to the last."""
    month_key = ["party_kind", "month_start"]
    dated_records = records.withColumn("month_start", month_start(F.col("received_at")))
    calendar = dated_records.agg(
        F.explode(month_sequence("month_start")).alias("month_start")
    ).withColumn("party_kind", F.explode(F.lit([CUSTOMER, SUPPLIER])))
    # Stored entries have a null month, so they sort first and seed the running total.
    entries = _get_first_records_for_new_codes(
        dated_records, archives, month_key
    ).unionByName(archives.select("party_kind"), allowMissingColumns=True)
    cumulative_window = Window.partitionBy("party_kind").orderBy("month_start")
    return (
        entries.withColumn("entries", F.lit(1))
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy(*month_key)
        .agg(sum_counts("entries").alias("added_count"))
        .withColumn("total_count", F.sum("added_count").over(cumulative_window))
        .where(F.col("month_start").isNotNull())
    )


def _edit_version() -> Column:
    return build_version_key(F.col("edited_at"), EDIT, F.col("edit_id"), F.lit(0))


def _max_entry_id(state: DataFrame) -> Column:
    """Return the maximum entry id for a row's `party_kind`, or 0 if that archive is empty."""
    kinds = (CUSTOMER, SUPPLIER)
    id_cols = [F.when(F.col("party_kind") == kind, F.col("entry_id")) for kind in kinds]
    max_ids = state.agg(*[null_to_zero(F.max(id_col)) for id_col in id_cols]).first()
    return map_lookup("party_kind", dict(zip(kinds, max_ids)))


def _null_unless_customer(value: Column) -> Column:
    return F.when(F.col("party_kind") == CUSTOMER, value)


def _compute_changed_entries(
    state: DataFrame, changes: DataFrame, max_id: Column
) -> DataFrame:
    """Compute `changed_entries` from the state, or any subset that covers all changed codes."""
    stored = state.select(
        *ARCHIVE_ENTRY_KEY,
        F.struct("entry_id", "is_original", "is_deleted", "version").alias("stored"),
    )
    stored_version = F.col("stored.version")
    delete_version = F.col("deleted_in")
    retains_id = ~F.col("stored.is_deleted") & (
        delete_version.isNull() | (delete_version < stored_version)
    )
    changed = (
        _get_latest_changes(changes)
        .join(stored, list(ARCHIVE_ENTRY_KEY), "left")
        .where(stored_version.isNull() | (F.col("version") > stored_version))
        .withColumn("appended", ~F.col("is_deleted") & ~retains_id.eqNullSafe(True))
    )
    numbered = number_rows(
        changed, ["party_kind", "appended"], ["saved_in", "party_code"], "place"
    )
    new_id = F.when(F.col("appended"), max_id + F.col("place"))
    return numbered.select(
        *ARCHIVE_ENTRY_KEY,
        F.coalesce(new_id, "stored.entry_id").alias("entry_id"),
        *NAME_FIELDS,
        F.col("stored.is_original").eqNullSafe(True).alias("is_original"),
        "is_deleted",
        "version",
    )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each entry's latest change, with the versions of its last delete and the next save."""
    deletes = (
        changes.where("is_deleted")
        .groupBy(*ARCHIVE_ENTRY_KEY)
        .agg(F.max("version").alias("deleted_in"))
    )
    is_after_delete = F.col("deleted_in").isNull() | (
        F.col("version") > F.col("deleted_in")
    )
    return (
        lookup_join(changes, deletes, ARCHIVE_ENTRY_KEY)
        .groupBy(*ARCHIVE_ENTRY_KEY)
        .agg(
            F.max(F.struct("version", "is_deleted", *NAME_FIELDS)).alias("last"),
            F.max("deleted_in").alias("deleted_in"),
            F.min(F.when(is_after_delete, F.col("version"))).alias("saved_in"),
        )
        .select(*ARCHIVE_ENTRY_KEY, "last.*", "deleted_in", "saved_in")
    )


def _get_first_records_for_new_codes(
    records: DataFrame, archives: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from the first valid record of each code not yet in the archives."""
    return (
        records.where(is_valid_record())
        .groupBy(*ARCHIVE_ENTRY_KEY)
        .agg(F.min_by(F.struct(*columns), "version").alias("first"))
        .join(archives, list(ARCHIVE_ENTRY_KEY), "left_anti")
        .select("first.*")
    )
