"""Import, edit, export and query the customer and supplier archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.jobs import archives as jobs
from ledgermill.jobs import exports
from ledgermill.operators import archives
from ledgermill.operators.archive_history import build_entry_versions
from ledgermill.operators.ordering import number_rows
from ledgermill.sources.archives import read_published_entries, read_archives
from ledgermill.sources.files import describe_files
from ledgermill.sources.import_files import open_import_files, parse_import_files
from ledgermill.sources.results import ResultFolder
from ledgermill.sources.tables import read_table, read_tables
from ledgermill.vocabulary import (
    ARCHIVE_ENTRY_KEY,
    ARCHIVE_HEADINGS,
    CUSTOMER,
    NAME_FIELDS,
    SUPPLIER,
    PartyKind,
)


def import_file_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
    party_kind: PartyKind = CUSTOMER,
) -> DataFrame:
    """Parse import files into trimmed records; `party_kind` specifies what `files_dir` contains.

    This previews an import without applying it. Codes remain strings to preserve leading zeros.
    Rejected files and records missing a code or name are quarantined.
    """
    results = ResultFolder.at(spark, output_dir)
    jobs.stage_import_files(
        open_import_files(spark, data_dir, files_dir, party_kind), results
    )
    return results.read("records")


def customer_file_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Upsert customer files into the archive and return all customers.

    Files are applied in the order received. The latest record for a code overwrites all name
    fields, even with empty values. No entries are deleted. `entry_id` is null for codes added by
    imports.
    """
    return _import_party_files(spark, data_dir, output_dir, files_dir, CUSTOMER)


def supplier_file_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Upsert supplier files into the archive and return all suppliers.

    Follows the same rules as `customer_file_import`, except that suppliers have no parent name.
    """
    return _import_party_files(spark, data_dir, output_dir, files_dir, SUPPLIER)


def import_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dry-run outcome or rejection reason for each import file.

    Intended as feedback for each sender. A record counts as `imported` only if it introduces a new
    code, and counts as `updated` even if no values change.
    """
    imports = parse_import_files(read_table(spark, data_dir, "import_files"))
    return jobs.build_import_report(imports, read_archives(spark, data_dir)).drop(
        "received_at"
    )


def archive_bulk_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert import rows into both archives and return each entry as added, updated or kept.

    Values are trimmed, and the latest row for a code overwrites all name fields. Rows missing a
    code or name go to `rejected_rows`. Updated entries keep their rank, which matching relies on.
    """
    results = ResultFolder.at(spark, output_dir)
    import_rows = read_table(spark, data_dir, "import_rows")
    jobs.import_rows(import_rows, read_archives(spark, data_dir), results)
    outcome = (
        F.when(~F.col("is_original"), "added")
        .when(F.col("version").isNotNull(), "updated")
        .otherwise("kept")
    )
    return read_published_entries(results).select(
        *ARCHIVE_ENTRY_KEY, *NAME_FIELDS, outcome.alias("outcome")
    )


def import_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated and rejected rows in each import batch.

    Batches are evaluated in the order received, so only the first row with a new code counts as an
    insert. Duplicate rows are counted once.
    """
    records = archives.clean_import_rows(
        read_table(spark, data_dir, "import_rows").distinct()
    )
    batch_key = ["batch_id", "party_kind"]
    return archives.count_imports(records, read_archives(spark, data_dir), batch_key)


def archive_apply_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the logged saves and deletes to both archives and return the remaining entries.

    Unlike imports, edits are not trimmed, so a whitespace-padded code is a different code. A
    deleted code can be saved again, and then counts as the newest entry.
    """
    results = ResultFolder.at(spark, output_dir)
    edits = read_table(spark, data_dir, "archive_edits")
    jobs.apply_edits(edits, read_archives(spark, data_dir), results)
    last_edit_id = archives.last_source("last_edit_id")
    return read_published_entries(results).select(
        *ARCHIVE_ENTRY_KEY, *NAME_FIELDS, last_edit_id
    )


def live_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply file imports, row imports and edits chronologically and return the ranked entries.

    On timestamp ties, files apply first, then rows, then edits. An updated entry keeps its
    `entry_rank`, which sets match priority; new entries and those saved after a delete rank last.
    Pass `output_dir` to the closing jobs as their `archive_dir`.
    """
    results = ResultFolder.at(spark, output_dir)
    changes = read_tables(spark, data_dir, *jobs.CHANGE_TABLES)
    jobs.maintain_archives(*changes, read_archives(spark, data_dir), results)
    return archives.rank_entries_for_matching(read_published_entries(results))


def archive_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both archives as CSV sorted by code and return the entries read back from the files.

    The files use the import headers, so they can be edited and reimported. Missing names become
    empty strings.
    """
    results = ResultFolder.at(spark, output_dir)
    exports.export_as_csv(read_archives(spark, data_dir), results)
    exported = exports.read_csv_exports(results)
    numbered = number_rows(exported, ["party_kind"], ["party_code"], "export_row")
    return numbered.select(*ARCHIVE_ENTRY_KEY, "export_row", *NAME_FIELDS)


def archive_workbook_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both archives and their blank import templates as xlsx, and list the files.

    Use `fetch_archive_files` to retrieve them. Large archives are split across multiple files.
    """
    results = ResultFolder.at(spark, output_dir)
    exports.export_as_workbooks(read_archives(spark, data_dir), results)
    return describe_files(results.read("archive_files"))


def archive_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored entry, if any, for each code in the edit log.

    Shows which values clerks were overwriting. Codes must match exactly, including leading zeros
    and whitespace.
    """
    edits = read_table(spark, data_dir, "archive_edits")
    return archives.look_up_codes(edits, read_archives(spark, data_dir))


def archive_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that match each saved search.

    Terms are matched as literal, case-insensitive substrings of the concatenated code and names. An
    empty term matches everything.
    """
    terms = read_table(spark, data_dir, "search_terms")
    matches = archives.search_entries(terms, read_archives(spark, data_dir))
    return matches.select("term_id", "party_code", "party_kind", "full_name")


def archive_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each entry for auditing.

    Entries that predate the edit log have a null `valid_from`, and current versions have a null
    `valid_to`. No-op saves do not create a version.
    """
    results = ResultFolder.at(spark, output_dir)
    customers, suppliers, edits = read_tables(
        spark, data_dir, "customer_archive", "supplier_archive", "archive_edits"
    )
    with results.publish() as run:
        versions = build_entry_versions(
            archives.union_archives(customers, suppliers), edits
        )
        run.replace("archive_history", versions.drop("added_in"))
    return results.read("archive_history")


def archive_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archive's monthly growth from imports.

    A code is counted in the month of its first valid row. Months without imports are included, so
    the series can be charted without gap filling.
    """
    records = archives.clean_import_rows(read_table(spark, data_dir, "import_rows"))
    return archives.compute_monthly_growth(records, read_archives(spark, data_dir))


def _import_party_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    files_dir: str | None,
    kind: str,
) -> DataFrame:
    results = ResultFolder.at(spark, output_dir)
    matches_kind = F.col("party_kind") == kind
    files = open_import_files(spark, data_dir, files_dir, kind).where(matches_kind)
    jobs.import_files(files, read_archives(spark, data_dir), results)
    original_id = F.when(F.col("is_original"), F.col("entry_id")).alias("entry_id")
    entries = read_published_entries(results).where(matches_kind)
    last_import_id = archives.last_source("last_import_id")
    return entries.select(*ARCHIVE_HEADINGS[kind], original_id, last_import_id)
