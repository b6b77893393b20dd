"""Read the archives from a data folder or from a result folder maintained by import jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.operators.archives import union_archives, get_active_entries
from ledgermill.sources.results import ResultFolder
from ledgermill.sources.tables import read_table
from ledgermill.vocabulary import ARCHIVE_HEADINGS, CUSTOMER, SUPPLIER

ARCHIVE_TABLE = "archives"


def read_published_entries(results: ResultFolder) -> DataFrame:
    """Read the active customer and supplier entries from a result folder."""
    return get_active_entries(results.read(ARCHIVE_TABLE))


def read_archive(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read the entries for one party kind, preferring published archives over input tables."""
    results = ResultFolder(spark, folder)
    if not results.has(ARCHIVE_TABLE):
        return read_table(spark, folder, f"{kind}_archive")
    entries = read_published_entries(results).where(F.col("party_kind") == kind)
    return entries.select("entry_id", *ARCHIVE_HEADINGS[kind])


def read_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the customer archive."""
    return read_archive(spark, folder, CUSTOMER)


def read_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the supplier archive."""
    return read_archive(spark, folder, SUPPLIER)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the customer and supplier archives with a `party_kind` column."""
    return union_archives(read_customers(spark, folder), read_suppliers(spark, folder))
