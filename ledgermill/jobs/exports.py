"""Jobs that export the archives in re-importable formats."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.text import or_empty
from ledgermill.operators.ordering import number_rows
from ledgermill.sources.results import ResultFolder
from ledgermill.sources.scratch import materialize
from ledgermill.sources.xlsx_output import as_tab_rows, pack_workbooks, tab_named
from ledgermill.vocabulary import ARCHIVE_HEADINGS, CUSTOMER, SUPPLIER

# Workbook and tab title for each archive, and the suffix added for its blank import template.
ARCHIVE_TITLES = {CUSTOMER: "客户档案", SUPPLIER: "供应商档案"}
IMPORT_TEMPLATE_SUFFIX = "导入模板"


def export_as_csv(archives: DataFrame, results: ResultFolder) -> None:
    """Publish `customer_export` and `supplier_export` as CSV, sorted by code across part files."""
    with results.publish() as run:
        for kind, headers in ARCHIVE_HEADINGS.items():
            entries = archives.where(F.col("party_kind") == kind).orderBy("party_code")
            columns = [
                or_empty(field).alias(header) for field, header in headers.items()
            ]
            run.replace(f"{kind}_export", entries.select(*columns), file_format="csv")


def read_csv_exports(results: ResultFolder) -> DataFrame:
    """Read and union both CSV exports, mapping their headers back to internal column names."""
    customers, suppliers = (
        results.read(f"{kind}_export")
        .toDF(*headers)
        .withColumn("party_kind", F.lit(kind))
        for kind, headers in ARCHIVE_HEADINGS.items()
    )
    return customers.unionByName(suppliers, allowMissingColumns=True).fillna("")


def export_as_workbooks(archives: DataFrame, results: ResultFolder) -> None:
    """Publish `archive_files`: each archive as xlsx sorted by code, and its blank import template."""
    with results.publish() as run:
        numbered = number_rows(archives, ["party_kind"], ["party_code"], "row_no")
        tabs = []
        for kind, title in ARCHIVE_TITLES.items():
            entries = numbered.where(F.col("party_kind") == kind).withColumn(
                "title", F.lit(title)
            )
            workbooks = results.spark.range(1, numPartitions=1).select(
                F.explode(F.lit([title, title + IMPORT_TEMPLATE_SUFFIX])).alias("title")
            )
            tabs.append(
                as_tab_rows(
                    entries, workbooks, tab_named(title), ARCHIVE_HEADINGS[kind]
                )
            )
        tab_rows = materialize(reduce(DataFrame.union, tabs))
        run.replace("archive_files", pack_workbooks(tab_rows, ["title"], "title"))
