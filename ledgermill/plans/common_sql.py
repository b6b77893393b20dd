"""Common table expressions (CTEs) shared by the `*_sql` modules.

Those modules reimplement each query in plain DuckDB SQL over views named after the input tables.
They favour clarity over speed, share no code with the Spark implementation, and serve as its
reference in tests.
"""

SUBTOTAL_PATTERN = "'小计|合计|统计|汇总'"
NUMBER_PATTERN = r"'-?[0-9]{1,15}(\.[0-9]+)?'"


def total(amount: str, condition: str = "true") -> str:
    """Return SQL that sums an amount over matching rows, treating nulls and empty input as 0."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(28, 2)"


def format_money_sql(amount: str) -> str:
    """Return SQL that formats an amount with thousands separators and two decimal places."""
    return (
        f"if({amount} < 0, '-', '') || format('{{:,}}', trunc(abs({amount}))::BIGINT)"
        f" || right({amount}::DECIMAL(28, 2)::VARCHAR, 3)"
    )


def _cell_text_sql(header: str) -> str:
    return f"texts[list_position(headings, '{header}')]"


def _cell_decimal_sql(header: str) -> str:
    text = _cell_text_sql(header)
    return (
        f"if(regexp_full_match({text}, {NUMBER_PATTERN}), {text}, NULL)::DECIMAL(18, 2)"
    )


def _trim_sql(column: str) -> str:
    whitespace = r"[\pZ\t-\r\x{85}]+"
    return f"regexp_replace(coalesce({column}, ''), '^{whitespace}|{whitespace}$', '', 'g')"


AMOUNT_SUMS = f"""
    {total("gross_total")} AS gross_total,
    {total("net_amount")} AS net_amount,
    {total("tax_amount")} AS tax_amount"""
COUNT_SUM = "coalesce(sum(invoice_count), 0)::BIGINT AS invoice_count"

STORED_LINES_CTES = f"""
lines AS (
    SELECT *, if(invoice_type = '进项', 'payable', 'receivable') AS ledger,
           if(invoice_type = '进项', 'supplier', 'customer') AS party_kind
    FROM invoice_lines WHERE party_name <> '合计'
),
sales AS (SELECT * FROM lines WHERE ledger = 'receivable'),
company_months AS (SELECT DISTINCT company_id, acct_month FROM invoice_lines),
party_totals AS (
    SELECT company_id, acct_month, ledger, party_name, {AMOUNT_SUMS}, {COUNT_SUM}
    FROM lines GROUP BY ALL
),
ledgers AS (
    SELECT *, row_number() OVER (
        PARTITION BY company_id, acct_month, ledger ORDER BY gross_total DESC, party_name
    ) AS gross_rank
    FROM party_totals
),
receivables AS (SELECT * EXCLUDE (ledger) FROM ledgers WHERE ledger = 'receivable')"""

ARCHIVES_CTES = """
archives AS (
    SELECT 'customer' AS party_kind, * FROM customer_archive
    UNION ALL BY NAME
    SELECT 'supplier' AS party_kind, * FROM supplier_archive
),
aliases AS (
    SELECT DISTINCT * FROM (
        SELECT *, unnest([full_name, short_name, parent_name]) AS party_name FROM archives
    ) WHERE party_name <> ''
),
winners AS (
    SELECT *, count(*) OVER same_alias AS candidate_count FROM aliases
    WINDOW same_alias AS (PARTITION BY party_kind, party_name)
    QUALIFY entry_id = min(entry_id) OVER same_alias
),
customer_codes AS (SELECT party_name, party_code FROM winners WHERE party_kind = 'customer')"""

IMPORTS_CTES = f"""
records AS (
    SELECT DISTINCT batch_id, row_no, party_kind, received_at,
           {_trim_sql("party_code")} AS party_code,
           {_trim_sql("full_name")} AS full_name,
           {_trim_sql("short_name")} AS short_name,
           if(party_kind = 'customer', {_trim_sql("parent_name")}, NULL) AS parent_name
    FROM import_rows
),
valid_records AS (
    SELECT r.*, a.entry_id,
           row_number() OVER (ORDER BY received_at, batch_id, row_no) AS turn,
           row_number() OVER same_code = 1 AND a.entry_id IS NULL AS adds_code,
           lead(row_no) OVER same_code IS NULL AS is_last
    FROM records r LEFT JOIN archives a USING (party_kind, party_code)
    WHERE party_code <> '' AND r.full_name <> ''
    WINDOW same_code AS (PARTITION BY party_kind, party_code ORDER BY received_at, batch_id, row_no)
),
imported AS (
    SELECT * FROM valid_records WHERE is_last
    UNION ALL BY NAME
    SELECT * FROM archives ANTI JOIN valid_records USING (party_kind, party_code)
)"""

SHEETS_CTES = f"""
grid AS (SELECT *, list_transform(cells, lambda c: nullif(c.v, '')) AS texts FROM sheet_rows),
markers(place, invoice_type, marker) AS (
    VALUES (1, '专票', '本月开出专票'), (2, '普票', '本月开出普票'), (3, '进项', '本月收到进项')
),
starts AS (
    SELECT upload_id, sheet_name, place, invoice_type, min(row_idx) AS start_row
    FROM grid JOIN markers ON contains(texts[1], marker) GROUP BY ALL
),
unbroken_rows AS (
    SELECT upload_id, sheet_name, place, row_idx
    FROM starts JOIN grid USING (upload_id, sheet_name)
    WHERE row_idx > start_row AND NOT regexp_matches(texts[1], {SUBTOTAL_PATTERN})
    QUALIFY row_idx - start_row
        = row_number() OVER (PARTITION BY upload_id, sheet_name, place ORDER BY row_idx)
),
bounds AS (
    SELECT upload_id, sheet_name, invoice_type, start_row,
           coalesce(lead(start_row) OVER stacked - 1, last_row, start_row) AS end_row,
           lead(start_row) OVER stacked IS NULL AS is_last
    FROM starts LEFT JOIN (
        SELECT upload_id, sheet_name, place, max(row_idx) AS last_row
        FROM unbroken_rows GROUP BY ALL
    ) USING (upload_id, sheet_name, place)
    WINDOW stacked AS (PARTITION BY upload_id, sheet_name ORDER BY place)
),
sections AS (
    SELECT b.*, min(g.row_idx) AS header_row, arg_min(g.texts, g.row_idx) AS headings
    FROM bounds b LEFT JOIN grid g
      ON g.upload_id = b.upload_id AND g.sheet_name = b.sheet_name
     AND g.row_idx BETWEEN start_row AND least(end_row, start_row::BIGINT + 4)
     AND list_has_all(g.texts, ['单位名称', '日期'])
    GROUP BY ALL
),
sheet_status AS (
    SELECT upload_id, sheet_name, CASE
        WHEN count(start_row) = 0 THEN 'no_sections'
        WHEN count(header_row) < count(start_row) THEN 'no_header'
        WHEN count(*) FILTER (invoice_type <> '进项') < 2 THEN 'no_sales_section'
        ELSE 'ok' END AS sheet_status
    FROM (SELECT DISTINCT upload_id, sheet_name FROM grid)
    LEFT JOIN sections USING (upload_id, sheet_name) GROUP BY ALL
),
splittable AS (
    SELECT * FROM sections JOIN sheet_status USING (upload_id, sheet_name)
    WHERE sheet_status <> 'no_header'
),
body AS (
    SELECT upload_id, sheet_name, row_idx, invoice_type,
           {_cell_text_sql("单位名称")} AS party_name, {_cell_text_sql("日期")} AS invoice_date,
           {_cell_decimal_sql("发票张数")} AS invoice_count, {_cell_text_sql("发票号")} AS invoice_no,
           {_cell_decimal_sql("单票合计")} AS gross_total, {_cell_decimal_sql("金额")} AS net_amount,
           {_cell_decimal_sql("税额")} AS tax_amount, {_cell_text_sql("备注")} AS remark,
           upper(cells[6].fill) AS fill,
           coalesce(regexp_matches(fill, 'FFFF00|92D050'), false) AS marked,
           regexp_matches(party_name, {SUBTOTAL_PATTERN}) AS has_keyword,
           if(invoice_type = '进项', 'payable', 'receivable') AS ledger,
           end_row, texts, headings, sheet_status
    FROM splittable JOIN grid USING (upload_id, sheet_name)
    WHERE row_idx > header_row AND (is_last OR row_idx <= end_row)
),
sheet_lines AS (SELECT * FROM body WHERE row_idx <= end_row AND NOT has_keyword),
booked AS (SELECT * FROM sheet_lines WHERE NOT marked),
sheet_ledgers AS (
    SELECT upload_id, sheet_name, ledger, party_name, count(*) AS line_count, {AMOUNT_SUMS},
           trunc(coalesce(sum(invoice_count), 0))::BIGINT AS invoice_count
    FROM booked WHERE sheet_status = 'ok' GROUP BY ALL
)"""

REQUESTS_CTES = """
requests AS (
    SELECT *, coalesce(req_year, 2026) AS acct_year, req_month || '月' AS sheet_name, CASE
        WHEN coalesce(file_name, '') = '' THEN 'no_file'
        WHEN size_bytes > 104857600 THEN 'too_large'
        WHEN coalesce(req_month, 0) NOT BETWEEN 1 AND 12 THEN 'bad_month'
        WHEN acct_year NOT BETWEEN 2000 AND 2100 THEN 'bad_year' END AS refusal
    FROM uploads
)"""

CLASSIFIED_UPLOADS_CTES = f"""{SHEETS_CTES}, {REQUESTS_CTES},
rated AS (
    SELECT *, coalesce(refusal, sheet_status, 'no_sheet') AS status
    FROM requests LEFT JOIN sheet_status USING (upload_id, sheet_name)
),
good_uploads AS (
    SELECT *, lag(upload_id) OVER same_period AS previous_upload_id,
           row_number() OVER same_period AS ok_uploads,
           lead(upload_id) OVER same_period IS NULL AS is_current
    FROM rated WHERE status = 'ok'
    WINDOW same_period AS (
        PARTITION BY company_id, acct_year, req_month ORDER BY uploaded_at, upload_id
    )
),
upload_ledgers AS (
    SELECT * FROM sheet_ledgers SEMI JOIN good_uploads USING (upload_id, sheet_name)
)"""
