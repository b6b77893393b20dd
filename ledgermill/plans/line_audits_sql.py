"""DuckDB SQL equivalents of the queries in `line_audits`."""

from ledgermill.plans.common_sql import STORED_LINES_CTES, total

_INVOICE_NUMBERS_CTES = """
items AS (
    SELECT line_id, trim(unnest(regexp_split_to_array(invoice_no, '[、,/]')), ' ') AS item FROM lines
),
ends AS (
    SELECT line_id, string_split(
        if(regexp_full_match(item, '[0-9]{1,20}(-[0-9]{1,20})?'), item, NULL), '-'
    ) AS parts
    FROM items
),
ranges AS (
    SELECT line_id, parts[1]::HUGEINT AS low,
           low - low % ('1' || repeat('0', length(parts[-1])))::HUGEINT + parts[-1]::HUGEINT AS high
    FROM ends
    QUALIFY bool_and(coalesce(high - low BETWEEN 0 AND 999, false)) OVER (PARTITION BY line_id)
),
numbers AS (
    SELECT DISTINCT line_id,
           (low + unnest(range((high - low + 1)::INT)))::DECIMAL(20, 0) AS invoice_number
    FROM ranges
)"""

LINE_ARITHMETIC_CHECK = f"""
WITH {STORED_LINES_CTES}
SELECT line_id, company_id, acct_month, invoice_type,
       if(gross_total IS NULL OR net_amount IS NULL OR tax_amount IS NULL,
          'missing_amount', 'mismatch') AS problem,
       (coalesce(gross_total, 0)::DECIMAL(28, 2) - coalesce(net_amount, 0)
           - coalesce(tax_amount, 0))::DECIMAL(28, 2) AS difference
FROM lines WHERE problem = 'missing_amount' OR difference <> 0
"""

INVOICE_COUNT_CHECK = f"""
WITH {STORED_LINES_CTES}, {_INVOICE_NUMBERS_CTES},
counted AS (
    SELECT line_id, count(*) AS number_count, min(invoice_number) AS lowest_no,
           max(invoice_number) AS highest_no
    FROM numbers GROUP BY ALL
)
SELECT line_id, CASE
        WHEN coalesce(invoice_no, '') = '' THEN 'missing'
        WHEN number_count IS NULL THEN 'unreadable'
        WHEN invoice_count IS DISTINCT FROM number_count THEN 'count_differs'
        ELSE 'ok' END AS status,
       number_count, lowest_no, highest_no
FROM lines LEFT JOIN counted USING (line_id)
"""

DUPLICATE_INVOICE_NUMBERS = f"""
WITH {STORED_LINES_CTES}, {_INVOICE_NUMBERS_CTES}
SELECT company_id, invoice_type, if(ledger = 'payable', party_name, '') AS issuer, invoice_number,
       count(*) AS line_count, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM lines JOIN numbers USING (line_id) GROUP BY ALL HAVING count(*) > 1
"""

INVOICE_NUMBER_GAPS = f"""
WITH {STORED_LINES_CTES}, {_INVOICE_NUMBERS_CTES},
neighbours AS (
    SELECT company_id, invoice_type, invoice_number, lead(invoice_number) OVER (
        PARTITION BY company_id, invoice_type ORDER BY invoice_number
    ) AS next_number
    FROM sales JOIN numbers USING (line_id)
)
SELECT company_id, invoice_type, (invoice_number + 1)::DECIMAL(20, 0) AS gap_first,
       (next_number - 1)::DECIMAL(20, 0) AS gap_last,
       (next_number - invoice_number - 1)::DECIMAL(20, 0) AS missing_count
FROM neighbours WHERE next_number - invoice_number > 1
"""

INVOICE_DATE_CUTOFF = rf"""
WITH {STORED_LINES_CTES},
forms AS (
    SELECT line_id, acct_month, invoice_date, regexp_extract_all(invoice_date, '[0-9]+') AS parts,
           regexp_replace(invoice_date, '[0-9]', '9', 'g') AS form
    FROM lines
),
parsed AS (
    SELECT *, CASE
        WHEN form = '99999' THEN DATE '1899-12-30' + invoice_date::INT
        WHEN regexp_full_match(form, '99?月99?日')
            THEN try_cast(concat_ws('-', year(acct_month), parts[1], parts[2]) AS DATE)
        WHEN parts[1] BETWEEN '1900' AND '2999' AND (
            regexp_full_match(form, '9999(-99?-99?|/99?/99?|\.99?\.99?|年99?月99?日)')
            OR regexp_full_match(form, '9999-99?-99? 99:99:99') AND invoice_date LIKE '%00:00:00'
        ) THEN try_cast(array_to_string(parts[:3], '-') AS DATE) END AS parsed_date
    FROM forms
)
SELECT line_id, parsed_date, CASE
    WHEN coalesce(invoice_date, '') = '' THEN 'missing'
    WHEN parsed_date IS NULL THEN 'unreadable'
    WHEN parsed_date < acct_month THEN 'earlier'
    WHEN parsed_date > last_day(acct_month) THEN 'later'
    ELSE 'in_month' END AS status
FROM parsed
"""

TAX_RATE_BREAKDOWN = f"""
WITH {STORED_LINES_CTES},
scaled AS (
    SELECT *, abs(net_amount)::DECIMAL(28, 2) AS base,
           200 * sign(net_amount) * tax_amount::DECIMAL(28, 2) AS doubled
    FROM lines
)
SELECT company_id, acct_month, invoice_type, coalesce(rate, -1)::INT AS rate_percent,
       count(*) AS line_count, {total("net_amount")} AS net_amount,
       {total("tax_amount")} AS tax_amount
FROM scaled LEFT JOIN (SELECT range::INT AS rate FROM range(101))
  ON doubled >= (2 * rate - 1) * base AND doubled < (2 * rate + 1) * base AND doubled > -base
GROUP BY ALL
"""

AMOUNT_OUTLIERS = f"""
WITH {STORED_LINES_CTES},
positive AS (SELECT * FROM sales WHERE gross_total > 0),
medians AS (
    SELECT company_id, party_name,
           list_sort(list(gross_total))[(count(*) + 1) // 2] AS median_gross,
           count(*) AS group_lines
    FROM positive GROUP BY ALL HAVING count(*) >= 8
)
SELECT line_id, company_id, party_name, gross_total, median_gross, group_lines,
       if(gross_total > median_gross, 'high', 'low') AS direction
FROM positive JOIN medians USING (company_id, party_name)
WHERE greatest(gross_total, median_gross) >= 10 * least(gross_total, median_gross)::DECIMAL(28, 2)
"""

# Match the nearest preceding invoice where the amounts from it through the credit note sum to zero.
CREDIT_NOTE_MATCHES = f"""
WITH {STORED_LINES_CTES},
running AS (
    SELECT *, abs(gross_total) AS amount, row_number() OVER so_far AS turn,
           sum(gross_total) OVER so_far AS balance
    FROM lines WINDOW so_far AS (
        PARTITION BY company_id, invoice_type, party_name, abs(gross_total)
        ORDER BY acct_month, line_id
    )
)
SELECT n.line_id, n.company_id, n.acct_month, n.invoice_type, n.party_name, n.gross_total,
       arg_max(i.line_id, i.turn) AS invoice_line_id, max(i.acct_month) AS invoice_month
FROM running n LEFT JOIN running i
  ON i.company_id = n.company_id AND i.invoice_type = n.invoice_type
 AND i.party_name = n.party_name AND i.gross_total = n.amount
 AND i.turn < n.turn AND i.balance - i.gross_total = n.balance
WHERE n.gross_total < 0 GROUP BY ALL
"""
