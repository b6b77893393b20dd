"""DuckDB SQL equivalents of the exact (non-approximate) queries in `reports`."""

from ledgermill.plans.common_sql import STORED_LINES_CTES, total

_IS_SALE = "ledger = 'receivable'"
_IS_PURCHASE = "ledger = 'payable'"

PARTY_YEAR_TO_DATE = f"""
WITH {STORED_LINES_CTES},
pairs AS (
    SELECT this.*, other.gross_total AS other_gross,
           date_diff('month', other.acct_month, this.acct_month) AS months_back
    FROM party_totals this JOIN party_totals other USING (company_id, ledger, party_name)
)
SELECT company_id, ledger, party_name, acct_month, gross_total,
       {total("other_gross", "months_back BETWEEN 0 AND month(acct_month) - 1")}
           AS year_to_date_gross,
       {total("other_gross", "months_back = 1")} AS previous_month_gross,
       (gross_total - previous_month_gross)::DECIMAL(28, 2) AS change_gross
FROM pairs GROUP BY company_id, ledger, party_name, acct_month, gross_total
"""

TOP_CUSTOMERS = f"""
WITH {STORED_LINES_CTES},
yearly AS (
    SELECT company_id, year(acct_month)::INT AS acct_year, party_name,
           {total("gross_total")} AS gross_total
    FROM sales GROUP BY ALL
)
SELECT company_id, acct_year, (row_number() OVER by_gross)::INT AS gross_rank, party_name,
       gross_total, gross_total::DOUBLE / sum(gross_total) OVER book AS gross_share,
       (sum(gross_total) OVER by_gross)::DOUBLE / sum(gross_total) OVER book AS cumulative_share
FROM yearly WHERE gross_total > 0
WINDOW book AS (PARTITION BY company_id, acct_year),
       by_gross AS (PARTITION BY company_id, acct_year ORDER BY gross_total DESC, party_name)
QUALIFY gross_rank <= 10
"""

CUSTOMER_SUPPLIER_NETTING = f"""
WITH {STORED_LINES_CTES}
SELECT company_id, party_name, {total("gross_total", _IS_SALE)} AS receivable_gross,
       {total("gross_total", _IS_PURCHASE)} AS payable_gross,
       greatest(least(receivable_gross, payable_gross), 0)::DECIMAL(28, 2) AS offset_gross,
       (receivable_gross - payable_gross)::DECIMAL(28, 2) AS net_position
FROM lines WHERE party_name <> '' GROUP BY company_id, party_name HAVING count(DISTINCT ledger) = 2
"""

VAT_CARRY_FORWARD = f"""
WITH RECURSIVE {STORED_LINES_CTES},
monthly AS (
    SELECT company_id, acct_month, {total("tax_amount", _IS_SALE)} AS output_tax,
           {total("tax_amount", _IS_PURCHASE)} AS input_tax,
           row_number() OVER (PARTITION BY company_id ORDER BY acct_month) AS turn
    FROM lines GROUP BY company_id, acct_month
),
carried(company_id, turn, credit_in) AS (
    SELECT company_id, turn, 0::DECIMAL(28, 2) FROM monthly WHERE turn = 1
    UNION ALL
    SELECT company_id, turn + 1, greatest(credit_in + input_tax - output_tax, 0)
    FROM carried JOIN monthly USING (company_id, turn)
)
SELECT company_id, acct_month, output_tax, input_tax, credit_in,
       greatest(output_tax - input_tax - credit_in, 0)::DECIMAL(28, 2) AS tax_due,
       greatest(credit_in + input_tax - output_tax, 0)::DECIMAL(28, 2) AS credit_out
FROM monthly JOIN carried USING (company_id, turn)
"""

FREQUENT_PARTIES = f"""
WITH {STORED_LINES_CTES}
SELECT ledger, party_name, (sum(count(*)) OVER (PARTITION BY ledger))::BIGINT AS ledger_lines,
       count(*) AS line_estimate
FROM lines GROUP BY ledger, party_name QUALIFY line_estimate * 200 >= ledger_lines
"""
