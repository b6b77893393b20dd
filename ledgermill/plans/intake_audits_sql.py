"""DuckDB SQL equivalents of the queries in `intake_audits`."""

from ledgermill.plans.common_sql import ARCHIVES_CTES, IMPORTS_CTES, total

RECEIVABLE_LIST_CHECK = f"""
WITH listed AS (
    SELECT *, party_name = '合计' AS is_total, nullif(party_name, '合计') AS customer
    FROM receivable_rows
)
SELECT company_id, acct_month, count(*) AS row_count,
       count(*) - count(party_name) AS unnamed_rows,
       count(customer) - count(DISTINCT customer) AS repeated_rows,
       count(*) FILTER (is_total) AS totals_rows, {total("gross_total")} AS debit_total,
       {total("gross_total", "is_total")} AS totals_gross
FROM listed GROUP BY ALL
"""

RESENT_WORKBOOKS = """
SELECT file_id, company_id, first(file_id) OVER copies AS original_file_id,
       first(company_id) OVER copies AS original_company_id
FROM workbook_files WHERE octet_length(file_bytes) > 0
WINDOW copies AS (PARTITION BY file_bytes ORDER BY received_at, file_id)
QUALIFY file_id <> original_file_id
"""

LOST_LEADING_ZEROS = f"""
WITH {ARCHIVES_CTES}, {IMPORTS_CTES},
fitted AS (
    SELECT r.party_kind, r.party_code, a.party_code AS stored_code,
           r.full_name = a.full_name AS same_name
    FROM valid_records r JOIN archives a
      ON a.party_kind = r.party_kind AND ltrim(a.party_code, '0') = ltrim(r.party_code, '0')
    WHERE r.entry_id IS NULL AND regexp_full_match(r.party_code, '0|[1-9][0-9]*')
      AND a.party_code <> ''
    QUALIFY row_number() OVER (PARTITION BY turn ORDER BY a.entry_id) = 1
)
SELECT party_kind, party_code, stored_code, count(*) AS row_count, bool_or(same_name) AS same_name
FROM fitted GROUP BY ALL
"""
