"""DuckDB SQL equivalents of the queries in `ledgers`."""

from ledgermill.plans.common_sql import (
    AMOUNT_SUMS,
    ARCHIVES_CTES,
    COUNT_SUM,
    STORED_LINES_CTES,
    format_money_sql,
    total,
)

RECEIVABLES_BY_CUSTOMER = f"WITH {STORED_LINES_CTES} SELECT * FROM receivables"

PAYABLES_BY_SUPPLIER = f"""
WITH {STORED_LINES_CTES}, {ARCHIVES_CTES}
SELECT l.* EXCLUDE (ledger), coalesce(party_code, '') AS supplier_code
FROM ledgers l LEFT JOIN winners w ON w.party_name = l.party_name AND party_kind = 'supplier'
WHERE ledger = 'payable'
"""

RECEIVABLES_BY_CODE = f"""
WITH {STORED_LINES_CTES}, {ARCHIVES_CTES}
SELECT company_id, acct_month, coalesce(party_code, '') AS customer_code, full_name,
       count(DISTINCT party_name) AS spelling_count, {AMOUNT_SUMS}, {COUNT_SUM}
FROM sales LEFT JOIN winners USING (party_kind, party_name) GROUP BY ALL
"""

PARTY_LEDGERS_REBUILD = f"""
WITH {STORED_LINES_CTES},
complete AS (
    SELECT company_id, acct_month FROM invoice_lines WHERE invoice_type = '专票'
    INTERSECT
    SELECT company_id, acct_month FROM invoice_lines WHERE invoice_type = '普票'
)
SELECT * FROM ledgers SEMI JOIN complete USING (company_id, acct_month)
"""

LEDGER_GRAND_TOTALS = f"""
WITH {STORED_LINES_CTES},
totals AS (
    SELECT company_id, acct_month, ledger, count(DISTINCT party_name) AS party_count,
           {total("net_amount")} AS net_amount, {total("tax_amount")} AS tax_amount
    FROM (SELECT *, unnest(['receivable', 'payable']) AS ledger FROM company_months)
    LEFT JOIN lines USING (company_id, acct_month, ledger) GROUP BY ALL
)
SELECT *, {format_money_sql("net_amount")} AS net_text, {format_money_sql("tax_amount")} AS tax_text FROM totals
"""

SECTION_STATISTICS = f"""
WITH {STORED_LINES_CTES},
stored AS (SELECT company_id, acct_month, invoice_type, line_id FROM invoice_lines)
SELECT company_id, acct_month, invoice_type, count(party_name) AS line_count,
       count(*) - count(party_name) AS excluded_rows, {COUNT_SUM}, {AMOUNT_SUMS}
FROM stored NATURAL LEFT JOIN lines GROUP BY ALL
"""

SECTION_DETAIL_WITH_TOTALS = f"""
WITH {STORED_LINES_CTES}
SELECT company_id, acct_month, invoice_type,
       row_number() OVER (PARTITION BY company_id, acct_month, invoice_type ORDER BY line_id)
           AS row_no,
       false AS is_total, party_name, invoice_date, invoice_count, invoice_no,
       gross_total, net_amount, tax_amount, remark
FROM lines
UNION ALL
SELECT company_id, acct_month, invoice_type, line_count + 1, true, '合计', '', invoice_count, '',
       gross_total, net_amount, tax_amount, ''
FROM ({SECTION_STATISTICS})
"""
