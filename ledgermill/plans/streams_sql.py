"""Equivalent DuckDB SQL for the results of `streams` after all input has been processed."""

from ledgermill.plans.archives_sql import ARCHIVE_APPLY_EDITS
from ledgermill.plans.closing_sql import CLOSING_METRICS_CTES
from ledgermill.plans.common_sql import (
    AMOUNT_SUMS,
    ARCHIVES_CTES,
    COUNT_SUM,
    IMPORTS_CTES,
    SHEETS_CTES,
    STORED_LINES_CTES,
    total,
)

_IS_OVERDUE = "loaded_at >= acct_month + INTERVAL 2 MONTH"

UPLOAD_STREAM_CLOSE = f"""
WITH {CLOSING_METRICS_CTES}
SELECT company_id, acct_year, req_month, upload_id, ok_uploads, receivable_count, payable_count,
       unmatched_count, debit_total, credit_total
FROM good_uploads JOIN figures USING (upload_id) WHERE is_current
"""

SHEET_STREAM_LEDGERS = (
    f"WITH {SHEETS_CTES} SELECT * EXCLUDE (invoice_count) FROM sheet_ledgers"
)

ARCHIVE_IMPORT_STREAM = f"""
WITH {ARCHIVES_CTES}, {IMPORTS_CTES}
SELECT party_kind, party_code, full_name, short_name, parent_name, batch_id AS last_batch_id
FROM imported
"""

ARCHIVE_EDIT_STREAM = ARCHIVE_APPLY_EDITS

RECEIVABLES_STREAM = f"""
WITH {STORED_LINES_CTES}, {ARCHIVES_CTES}
SELECT company_id, acct_month, party_name, coalesce(party_code, '') AS customer_code,
       {AMOUNT_SUMS}, {COUNT_SUM}, max(loaded_at) AS last_loaded_at
FROM sales LEFT JOIN customer_codes USING (party_name) GROUP BY ALL
"""

# Any line can trigger an alert; min(line_id) matches the stream when lines arrive in ID order.
UNMATCHED_ALERT_STREAM = f"""
WITH {STORED_LINES_CTES}, {ARCHIVES_CTES}
SELECT company_id, party_name, min(line_id) AS line_id, arg_min(acct_month, line_id) AS acct_month
FROM sales ANTI JOIN customer_codes USING (party_name) GROUP BY ALL
"""

DOUBLE_ENTRY_STREAM = f"""
WITH {STORED_LINES_CTES}
SELECT line_id, first(line_id) OVER (
           PARTITION BY company_id, invoice_type, party_name, invoice_no, gross_total
           ORDER BY loaded_at, line_id
       ) AS original_line_id,
       company_id, gross_total
FROM lines WHERE regexp_matches(invoice_no, '[0-9]') QUALIFY original_line_id <> line_id
"""

DAILY_INTAKE_STREAM = f"""
WITH {STORED_LINES_CTES}
SELECT loaded_at::DATE AS load_day, invoice_type, count(*) AS line_count,
       {total("gross_total")} AS gross_total, count(*) FILTER ({_IS_OVERDUE}) AS overdue_lines,
       {total("gross_total", _IS_OVERDUE)} AS overdue_gross
FROM lines GROUP BY ALL
"""
