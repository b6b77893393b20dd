"""Equivalent DuckDB SQL for the queries in `vouchers`."""

from ledgermill.plans.common_sql import (
    AMOUNT_SUMS,
    ARCHIVES_CTES,
    COUNT_SUM,
    CLASSIFIED_UPLOADS_CTES,
    STORED_LINES_CTES,
    format_money_sql,
)

_MONTH_LABEL = "month(acct_month) || '月'"


def build_voucher_entries_cte(
    debits: str, vouchers: str, key: str, order_by: str = "gross_total DESC, party_name"
) -> str:
    """Build the `entries` CTE of voucher lines, with unused debit or credit amounts set to zero."""
    return f"""{ARCHIVES_CTES},
sums AS (
    SELECT {key}, count(is_debit) AS debit_count, {AMOUNT_SUMS}, {COUNT_SUM}
    FROM (SELECT DISTINCT {key} FROM {vouchers})
    LEFT JOIN (SELECT *, true AS is_debit FROM {debits}) USING ({key}) GROUP BY ALL
),
entries AS (
    SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS row_no,
           '应收账款' AS title, '122' AS account_code, '501,2210102' AS counter_account,
           coalesce(gross_total, 0)::DECIMAL(28, 2) AS debit, 0::DECIMAL(28, 2) AS credit,
           coalesce(party_code, '') AS customer_code, party_name, invoice_count AS attachments
    FROM {debits} LEFT JOIN customer_codes USING (party_name)
    UNION ALL
    SELECT {key}, debit_count + 1, '销售收入', '501', '122', 0, net_amount, '', '', invoice_count
    FROM sums
    UNION ALL
    SELECT {key}, debit_count + 2, '销项税', '2210102', '122', 0, tax_amount, '', '', invoice_count
    FROM sums
)"""


_MONTHLY_ENTRIES_CTES = f"""{STORED_LINES_CTES},
{build_voucher_entries_cte("receivables", "company_months", "company_id, acct_month")}"""

MONTH_END_VOUCHERS = f"""
WITH {CLASSIFIED_UPLOADS_CTES},
debits AS (SELECT * FROM upload_ledgers WHERE ledger = 'receivable'),
{build_voucher_entries_cte("debits", "good_uploads", "upload_id")}
SELECT upload_id, row_no, coalesce(voucher_no, 1) AS voucher_no, uploaded_at::DATE AS voucher_date,
       sheet_name || title AS summary, account_code, nullif(debit, 0) AS debit,
       nullif(credit, 0) AS credit, customer_code, attachments
FROM entries JOIN good_uploads USING (upload_id)
"""

CORRECTION_VOUCHERS = f"""
WITH {CLASSIFIED_UPLOADS_CTES},
signed AS (
    SELECT u.upload_id, l.* EXCLUDE (upload_id), if(l.upload_id = u.upload_id, 1, -1) AS sign
    FROM good_uploads u JOIN upload_ledgers l ON l.upload_id IN (u.upload_id, previous_upload_id)
    WHERE ok_uploads > 1 AND ledger = 'receivable'
),
debits AS (
    SELECT upload_id, party_name, sum(sign * gross_total) AS gross_total,
           sum(sign * net_amount) AS net_amount, sum(sign * tax_amount) AS tax_amount,
           sum(sign * invoice_count)::BIGINT AS invoice_count
    FROM signed GROUP BY ALL
),
{build_voucher_entries_cte("debits", "debits", "upload_id")},
highest AS (
    SELECT company_id, acct_year, req_month, greatest(max(voucher_no), 9000) AS highest_no
    FROM requests GROUP BY ALL
)
SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY entries.row_no) AS row_no,
       highest_no + dense_rank() OVER (
           PARTITION BY company_id, acct_year, req_month ORDER BY uploaded_at, upload_id
       ) AS voucher_no,
       uploaded_at::DATE AS voucher_date, req_month || '月' || title AS summary, account_code,
       nullif(debit, 0) AS debit, nullif(credit, 0) AS credit, customer_code, attachments
FROM entries JOIN requests USING (upload_id) JOIN highest USING (company_id, acct_year, req_month)
WHERE entries.debit <> 0 OR entries.credit <> 0
"""

RECEIVABLE_VOUCHER = f"""
WITH {_MONTHLY_ENTRIES_CTES}
SELECT company_id, acct_month, row_no, {_MONTH_LABEL} || title AS summary, account_code,
       counter_account, nullif(debit, 0) AS debit, nullif(credit, 0) AS credit, customer_code,
       attachments
FROM entries
"""

STANDALONE_VOUCHER = f"""
WITH {build_voucher_entries_cte("receivable_rows", "receivable_rows", "company_id, acct_month", "row_id")}
SELECT company_id, acct_month, row_no, acct_month AS voucher_date,
       {_MONTH_LABEL} || title AS summary, account_code,
       if(account_code = '122', counter_account, '') AS counter_account, debit, credit,
       customer_code, party_name AS customer_name, 1::BIGINT AS attachments
FROM entries
"""

CONSOLIDATED_VOUCHER = f"""
WITH {STORED_LINES_CTES},
debits AS (SELECT acct_month, party_name, {AMOUNT_SUMS}, {COUNT_SUM} FROM sales GROUP BY ALL),
{build_voucher_entries_cte("debits", "company_months", "acct_month")}
SELECT acct_month, row_no, account_code, party_name, customer_code, nullif(debit, 0) AS debit,
       nullif(credit, 0) AS credit, attachments
FROM entries
"""

VOUCHER_BALANCE = f"""
WITH {_MONTHLY_ENTRIES_CTES}
SELECT company_id, acct_month, count(*) AS entry_count,
       sum(debit)::DECIMAL(28, 2) AS debit_total, sum(credit)::DECIMAL(28, 2) AS credit_total,
       sum(debit - credit)::DECIMAL(28, 2) AS difference, sum(debit) = sum(credit) AS balanced
FROM entries GROUP BY ALL
"""

VOUCHER_PREVIEW = f"""
WITH {_MONTHLY_ENTRIES_CTES},
excerpts AS (
    SELECT 'head' AS excerpt, * FROM entries WHERE row_no <= 5
    UNION ALL
    SELECT 'tail', * FROM entries
    QUALIFY row_no > count(*) OVER (PARTITION BY company_id, acct_month) - 3
)
SELECT company_id, acct_month, excerpt, row_no, account_code,
       left({_MONTH_LABEL} || title, 10) AS summary,
       {format_money_sql("debit")} AS debit_text, {format_money_sql("credit")} AS credit_text
FROM excerpts
"""

TRIAL_BALANCE = f"""
WITH {_MONTHLY_ENTRIES_CTES},
calendar AS (
    SELECT company_id,
           unnest(generate_series(min(acct_month), max(acct_month), INTERVAL 1 MONTH))::DATE
               AS acct_month
    FROM company_months GROUP BY company_id
),
movements AS (
    SELECT company_id, acct_month, account_code,
           coalesce(sum(debit), 0)::DECIMAL(28, 2) AS debit,
           coalesce(sum(credit), 0)::DECIMAL(28, 2) AS credit
    FROM (SELECT *, unnest(['122', '501', '2210102']) AS account_code FROM calendar)
    LEFT JOIN entries USING (company_id, acct_month, account_code) GROUP BY ALL
)
SELECT company_id, acct_month, account_code,
       coalesce(sum(debit - credit) OVER (
           PARTITION BY company_id, account_code ORDER BY acct_month
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ), 0)::DECIMAL(28, 2) AS opening_balance,
       debit, credit, (opening_balance + debit - credit)::DECIMAL(28, 2) AS closing_balance
FROM movements
"""
