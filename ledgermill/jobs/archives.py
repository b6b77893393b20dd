"""Jobs that maintain the customer and supplier archives (master data).

The first run in a result folder is seeded from `initial_archives`. Later runs are incremental: they
start from the published state and write only changed entries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.operators.archive_history import edit_outcomes
from ledgermill.operators.archives import (
    CHANGE_COLUMNS,
    apply_changes,
    changed_entries,
    clean_import_rows,
    count_imports,
    edits_as_changes,
    entries_as_changes,
    flag_superseded_edits,
    is_valid_record,
    last_entry_ids,
    get_active_entries,
    build_initial_state,
)
from ledgermill.operators.joins import prefilter_by_keys
from ledgermill.operators.merging import find_survivors, merge_entries, retired_names
from ledgermill.operators.ordering import number_rows
from ledgermill.sources.archives import ARCHIVE_TABLE, read_archives
from ledgermill.sources.import_files import (
    IMPORT_FILE_KEY,
    RECORD_FIELDS,
    ParsedImports,
    parse_import_files,
)
from ledgermill.sources.results import ResultFolder, Run
from ledgermill.sources.scratch import materialize
from ledgermill.sources.tables import read_tables
from ledgermill.vocabulary import ARCHIVE_ENTRY_KEY, CUSTOMER, STATUS_OK

CHANGE_TABLES = ("import_files", "import_rows", "archive_edits")
HISTORY_TABLE = "archive_history"
LAST_IDS_TABLE = "last_entry_ids"


def stage_import_files(files: DataFrame, results: ResultFolder) -> None:
    """Publish the files' valid `records`, numbered in file order, without applying them."""
    with results.publish() as run:
        imports = parse_import_files(files)
        _quarantine_skipped_records(run, imports)
        valid = imports.records.where(is_valid_record()).fillna({"parent_name": ""})
        numbered = number_rows(
            valid, ["import_id"], ["position"], "record_no", sized_by=valid
        )
        record_no = F.col("record_no").cast("int")
        records = numbered.select("import_id", record_no, "party_kind", *RECORD_FIELDS)
        run.replace("records", records)


def import_files(
    files: DataFrame, initial_archives: DataFrame, results: ResultFolder
) -> None:
    """Upsert records from CSV or xlsx import files into the archives."""
    with results.publish() as run:
        merge_import_files(run, initial_archives, files)


def build_import_report(imports: ParsedImports, archives: DataFrame) -> DataFrame:
    """Return each file's status and its counts of inserted, updated and skipped entries."""
    counts = count_imports(imports.records, archives, IMPORT_FILE_KEY)
    return (
        imports.files.drop("problem")
        .join(
            counts.withColumnRenamed("rejected", "skipped"),
            list(IMPORT_FILE_KEY),
            "left",
        )
        .fillna(0, ["imported", "updated", "skipped"])
    )


def import_rows(
    rows: DataFrame, initial_archives: DataFrame, results: ResultFolder
) -> None:
    """Upsert row-level imports into the archives."""
    with results.publish() as run:
        merge_import_rows(run, initial_archives, rows)


def apply_edits(
    edits: DataFrame, initial_archives: DataFrame, results: ResultFolder
) -> None:
    """Apply unprocessed saves and deletes, and log each result in `edit_outcomes`.

    An edit is 'superseded' if an earlier run has already made a newer change to its entry.
    """
    with results.publish() as run:
        state = _load_state(results, initial_archives, edits)
        if results.has("edit_outcomes"):
            edits = edits.join(results.read("edit_outcomes"), "edit_id", "left_anti")
        if results.has(ARCHIVE_TABLE):
            flagged = materialize(flag_superseded_edits(edits, state))
            superseded = (
                flagged.where("superseded")
                .select("edit_id", *ARCHIVE_ENTRY_KEY)
                .distinct()
            )
            run.append(
                "edit_outcomes", superseded.withColumn("outcome", F.lit("superseded"))
            )
            edits = flagged.where("not superseded")
        run.append("edit_outcomes", edit_outcomes(get_active_entries(state), edits))
        merge_changes(run, initial_archives, edits_as_changes(edits))


def maintain_archives(
    files: DataFrame,
    rows: DataFrame,
    edits: DataFrame,
    initial_archives: DataFrame,
    results: ResultFolder,
) -> None:
    """Apply file imports, row imports and edits in time order, recording them in `archive_history`.

    Once that table exists, every job that changes this folder's archives also updates it.
    """
    with results.publish() as run:
        record_dfs = _ingest_files(run, initial_archives, files), _ingest_rows(
            run, rows
        )
        changes = materialize(_union_changes(*record_dfs, edits))
        if not results.has(HISTORY_TABLE):
            _record_history(run, changes.union(entries_as_changes(initial_archives)))
        merge_changes(run, initial_archives, changes)


def load_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's published customer history, or derive it from its imports and edits.

    Archives published without a history are treated as if they had never changed.
    """
    results = ResultFolder(spark, folder)
    is_customer = F.col("party_kind") == CUSTOMER
    if results.has(HISTORY_TABLE):
        return results.read(HISTORY_TABLE).where(is_customer)
    snapshot = entries_as_changes(read_archives(spark, folder).where(is_customer))
    if results.has(ARCHIVE_TABLE):
        return snapshot
    tables = read_tables(spark, folder, *CHANGE_TABLES)
    files, rows, edits = (table.where(is_customer) for table in tables)
    record_dfs = parse_import_files(files).records, clean_import_rows(rows)
    return snapshot.union(
        _union_changes(*(df.where(is_valid_record()) for df in record_dfs), edits)
    )


def merge_import_files(run: Run, initial_archives: DataFrame, files: DataFrame) -> None:
    """Within a run, upsert files not yet in `import_report` and append their counts to it."""
    merge_changes(run, initial_archives, _ingest_files(run, initial_archives, files))


def merge_import_rows(run: Run, initial_archives: DataFrame, rows: DataFrame) -> None:
    """Within a run, upsert valid rows and write invalid ones to `rejected_rows`."""
    merge_changes(run, initial_archives, _ingest_rows(run, rows))


def merge_changes(run: Run, initial_archives: DataFrame, changes: DataFrame) -> None:
    """Within a run, merge changes into the folder's archives.

    Entries are sorted by code and the maximum ids are stored separately, so later runs only need
    to read the affected entries.
    """
    state = _load_state(run.folder, initial_archives, changes)
    if run.folder.has(ARCHIVE_TABLE):
        last_ids = run.folder.read(LAST_IDS_TABLE)
        entries = changed_entries(state, changes, last_ids)
    else:
        last_ids = last_entry_ids(state.limit(0))
        entries = apply_changes(state, changes)
    run.update(
        ARCHIVE_TABLE,
        entries.sortWithinPartitions(*ARCHIVE_ENTRY_KEY),
        ARCHIVE_ENTRY_KEY,
    )
    if run.folder.has(HISTORY_TABLE):
        _record_history(run, changes.select(*CHANGE_COLUMNS).distinct())
    written_ids = run.written(ARCHIVE_TABLE).select(*last_ids.columns)
    run.replace(LAST_IDS_TABLE, last_entry_ids(written_ids.union(last_ids)))


def merge_duplicates(
    archives: DataFrame, reviews: DataFrame, results: ResultFolder
) -> None:
    """Publish the deduplicated `merged_archives` and a `code_map` from old to surviving codes.

    `retired_names` holds name variants that would otherwise stop matching, and `disputed_entries`
    holds possible duplicates that need manual review.
    """
    with results.publish() as run:
        survivors = materialize(find_survivors(archives, reviews))
        is_retired = (F.col("party_code") != F.col("surviving_code")).alias(
            "is_retired"
        )
        run.replace(
            "code_map",
            survivors.select(*ARCHIVE_ENTRY_KEY, "surviving_code", is_retired),
        )
        run.replace("disputed_entries", survivors.where("dispute is not null"))
        run.replace("merged_archives", merge_entries(survivors))
        run.replace(
            "retired_names", retired_names(survivors, run.written("merged_archives"))
        )


def _ingest_files(run: Run, initial_archives: DataFrame, files: DataFrame) -> DataFrame:
    """Add unprocessed files to `import_report` and return their valid records.

    A file replaced since its last import has a new `received_at` and is imported again.
    """
    if run.folder.has("import_report"):
        join_keys = [*IMPORT_FILE_KEY, "received_at"]
        imported = run.folder.read("import_report")
        # Anti-join only the key columns to avoid shuffling the contents of already imported files.
        new_keys = materialize(
            files.select(join_keys).join(imported, join_keys, "left_anti")
        )
        files = prefilter_by_keys(files, new_keys, ["import_id"]).join(
            new_keys, join_keys, "left_semi"
        )
    imports = parse_import_files(files)
    _quarantine_skipped_records(run, imports)
    valid = imports.records.where(is_valid_record())
    existing_entries = get_active_entries(
        _load_state(run.folder, initial_archives, valid)
    )
    run.append("import_report", build_import_report(imports, existing_entries))
    return valid


def _ingest_rows(run: Run, rows: DataFrame) -> DataFrame:
    """Write invalid rows to `rejected_rows` and return the valid records."""
    records = clean_import_rows(rows)
    rejected = records.where(~is_valid_record()).select(*rows.columns, "reject_reason")
    run.update("rejected_rows", rejected.distinct(), ["batch_id", "row_no"])
    return records.where(is_valid_record())


def _union_changes(
    file_records: DataFrame, row_records: DataFrame, edits: DataFrame
) -> DataFrame:
    records = file_records.select(*CHANGE_COLUMNS).union(
        row_records.select(*CHANGE_COLUMNS)
    )
    return records.unionByName(edits_as_changes(edits)).distinct()


def _record_history(run: Run, changes: DataFrame) -> None:
    run.update(HISTORY_TABLE, changes, [*ARCHIVE_ENTRY_KEY, "version"])


def _load_state(
    results: ResultFolder, initial_archives: DataFrame, changes: DataFrame
) -> DataFrame:
    """Load the affected entries' published state, or the full initial state on the first run."""
    if not results.has(ARCHIVE_TABLE):
        return build_initial_state(initial_archives)
    return results.read(
        ARCHIVE_TABLE, only=materialize(changes.select(*ARCHIVE_ENTRY_KEY).distinct())
    )


def _quarantine_skipped_records(run: Run, imports: ParsedImports) -> None:
    skipped = imports.records.where(~is_valid_record()).select(
        *IMPORT_FILE_KEY, "position", *RECORD_FIELDS, "reject_reason"
    )
    rejected_files = imports.files.where(F.col("status") != STATUS_OK)
    run.update("refused_files", rejected_files, ["import_id"], touched=imports.files)
    run.update("skipped_records", skipped, ["import_id"], touched=imports.files)
