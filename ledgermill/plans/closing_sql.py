"""DuckDB reference SQL for the queries in `closing`."""

from ledgermill.plans.common_sql import (
    ARCHIVES_CTES,
    CLASSIFIED_UPLOADS_CTES,
    REQUESTS_CTES,
    total,
)

_IS_RECEIVABLE = "ledger = 'receivable'"

CLOSING_METRICS_CTES = f"""{CLASSIFIED_UPLOADS_CTES}, {ARCHIVES_CTES},
figures AS (
    SELECT upload_id, coalesce(sum(line_count), 0)::BIGINT AS line_count,
           count(*) FILTER ({_IS_RECEIVABLE}) AS receivable_count,
           count(*) FILTER (ledger = 'payable') AS payable_count,
           count(*) FILTER ({_IS_RECEIVABLE} AND party_code IS NULL) AS unmatched_count,
           {total("gross_total", _IS_RECEIVABLE)} AS debit_total,
           {total("net_amount + tax_amount", _IS_RECEIVABLE)} AS credit_total
    FROM good_uploads LEFT JOIN upload_ledgers USING (upload_id)
    LEFT JOIN customer_codes USING (party_name) GROUP BY ALL
)"""

MONTH_END_CLOSE = f"""
WITH {CLOSING_METRICS_CTES}
SELECT upload_id, status, figures.* EXCLUDE (upload_id)
FROM rated LEFT JOIN figures USING (upload_id)
"""

# All columns of `close_result_files` except the location, which varies between runs.
RESULT_TABLE_SIZES = f"""
WITH {CLOSING_METRICS_CTES},
tabs(upload_id, title, table_name, data_rows) AS (
    SELECT upload_id, '发票明细', invoice_type, count(row_idx) + 1
    FROM good_uploads JOIN sections USING (upload_id, sheet_name)
    LEFT JOIN booked USING (upload_id, sheet_name, invoice_type) GROUP BY ALL
    UNION ALL SELECT upload_id, '发票明细', '应收数据', receivable_count FROM figures
    UNION ALL SELECT upload_id, '发票明细', '应付数据', payable_count FROM figures
    UNION ALL SELECT upload_id, '应收凭证分录', 'Sheet1', receivable_count + 2 FROM figures
    UNION ALL SELECT upload_id, '未匹配客户', '未匹配客户', unmatched_count FROM figures
    WHERE unmatched_count > 0
)
SELECT upload_id, sheet_name || title AS result_name, table_name, data_rows
FROM tabs JOIN good_uploads USING (upload_id)
"""

UPLOAD_VALIDATION = f"""
WITH {REQUESTS_CTES},
offers AS (
    SELECT upload_id, list_sort(list(DISTINCT sheet_name)) AS sheets FROM sheet_rows GROUP BY ALL
)
SELECT upload_id, acct_year,
       coalesce(refusal, if(list_contains(sheets, sheet_name), 'ok', 'no_sheet')) AS status,
       coalesce(array_to_string(sheets, ', '), '') AS available_sheets
FROM requests LEFT JOIN offers USING (upload_id)
"""

_SECTION_COUNTS = ", ".join(
    f"max({line_status}) FILTER (invoice_type = '{invoice_type}') AS {prefix}_{line_status}"
    for prefix, invoice_type in {
        "special": "专票",
        "ordinary": "普票",
        "purchase": "进项",
    }.items()
    for line_status in ("kept", "marked")
)

CLOSE_RUN_SUMMARY = f"""
WITH {CLOSING_METRICS_CTES},
fates AS (
    SELECT upload_id, invoice_type, count(*) FILTER (NOT l.marked) AS kept,
           count(*) FILTER (l.marked) AS marked
    FROM rated JOIN splittable USING (upload_id, sheet_name)
    LEFT JOIN sheet_lines l USING (upload_id, sheet_name, invoice_type)
    WHERE refusal IS NULL GROUP BY ALL
),
counts AS (SELECT upload_id, {_SECTION_COUNTS} FROM fates GROUP BY ALL),
offers AS (SELECT upload_id, available_sheets FROM ({UPLOAD_VALIDATION}))
SELECT upload_id, status,
       CASE WHEN status IN ('no_sections', 'no_header') THEN 'split'
            WHEN status = 'no_sales_section' THEN 'ledgers'
            WHEN status <> 'ok' THEN 'validation' END AS failed_stage,
       if(status = 'no_sheet', available_sheets, NULL) AS available_sheets,
       counts.* EXCLUDE (upload_id), figures.* EXCLUDE (upload_id, line_count)
FROM rated JOIN offers USING (upload_id)
LEFT JOIN counts USING (upload_id) LEFT JOIN figures USING (upload_id)
"""

# All columns of `close_to_invoice_lines` except the line IDs, which depend on earlier runs.
CURRENT_LINES = f"""
WITH {CLASSIFIED_UPLOADS_CTES}
SELECT upload_id, row_idx, company_id, make_date(acct_year, req_month, 1) AS acct_month,
       invoice_type, party_name, invoice_date,
       try_cast(trunc(invoice_count) AS INT) AS invoice_count,
       invoice_no, gross_total, net_amount, tax_amount, remark, uploaded_at AS loaded_at
FROM good_uploads JOIN booked USING (upload_id, sheet_name) WHERE is_current
"""

DETAILS_IN_SHEET_LAYOUT = f"""
WITH {CLASSIFIED_UPLOADS_CTES},
widths AS (
    SELECT upload_id, sheet_name, max(place) AS width
    FROM (SELECT *, unnest(texts) AS text, generate_subscripts(texts, 1) AS place FROM grid)
    WHERE text NOT NULL GROUP BY ALL
),
tabs AS (
    SELECT upload_id, sheet_name, invoice_type, list_resize(headings, width) || list_filter(
        ['发票张数', '发票号', '单票合计', '金额', '税额', '备注'], lambda h: NOT list_contains(headings, h)
    ) AS titles
    FROM good_uploads JOIN sections USING (upload_id, sheet_name)
    JOIN widths USING (upload_id, sheet_name)
),
totals AS (
    SELECT upload_id, invoice_type, titles, count(row_idx) + 1 AS row_no, MAP {{
        '单位名称': '合计', '发票张数': {total("invoice_count")}::TEXT,
        '单票合计': {total("gross_total")}::TEXT, '金额': {total("net_amount")}::TEXT,
        '税额': {total("tax_amount")}::TEXT
    }} AS shown
    FROM tabs LEFT JOIN booked USING (upload_id, sheet_name, invoice_type)
    GROUP BY upload_id, invoice_type, titles
),
tab_rows AS (
    SELECT upload_id, invoice_type, 0::BIGINT AS row_no, titles AS texts FROM tabs
    UNION ALL
    SELECT upload_id, invoice_type,
           row_number() OVER (PARTITION BY upload_id, invoice_type ORDER BY row_idx), texts
    FROM tabs JOIN booked USING (upload_id, sheet_name, invoice_type)
    UNION ALL
    SELECT upload_id, invoice_type, row_no,
           list_transform(titles, lambda h, n: if(list_position(titles, h) = n, shown[h], NULL))
    FROM totals
)
SELECT * FROM (
    SELECT upload_id, invoice_type, row_no, (generate_subscripts(texts, 1) - 1)::INT AS col_idx,
           unnest(texts) AS cell_text
    FROM tab_rows
) WHERE cell_text NOT NULL
"""

REUPLOAD_REPLACE = f"""
WITH {CLASSIFIED_UPLOADS_CTES}
SELECT company_id, acct_year, req_month, ledger, party_name, upload_id,
       gross_total, net_amount, tax_amount
FROM good_uploads JOIN upload_ledgers USING (upload_id) WHERE is_current
"""

_PAIR_DIFFERENCES = """
newer AS (SELECT * FROM pairs JOIN sheet_ledgers USING (upload_id, sheet_name)),
older AS (
    SELECT p.*, l.* EXCLUDE (upload_id, sheet_name) FROM pairs p JOIN sheet_ledgers l
      ON l.upload_id = p.previous_upload_id AND l.sheet_name = p.sheet_name
),
differences AS (
    SELECT upload_id, sheet_name, ledger, party_name, previous_upload_id,
           CASE WHEN o.line_count IS NULL THEN 'added' WHEN n.line_count IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           o.gross_total AS old_gross, n.gross_total AS new_gross,
           (coalesce(n.net_amount, 0) - coalesce(o.net_amount, 0))::DECIMAL(28, 2) AS net_change,
           (coalesce(n.tax_amount, 0) - coalesce(o.tax_amount, 0))::DECIMAL(28, 2) AS tax_change
    FROM newer n
    FULL JOIN older o USING (upload_id, sheet_name, previous_upload_id, ledger, party_name)
    WHERE old_gross IS DISTINCT FROM new_gross OR net_change <> 0 OR tax_change <> 0
)"""

REUPLOAD_DIFFERENCES = f"""
WITH {CLASSIFIED_UPLOADS_CTES},
pairs AS (SELECT upload_id, sheet_name, previous_upload_id FROM good_uploads WHERE ok_uploads > 1),
{_PAIR_DIFFERENCES}
SELECT * EXCLUDE (sheet_name) FROM differences
"""

RESTATED_MONTHS = f"""
WITH {CLASSIFIED_UPLOADS_CTES},
copies AS (
    SELECT r.* EXCLUDE (sheet_name), s.sheet_name
    FROM requests r JOIN sheet_status s USING (upload_id)
    WHERE refusal IS NULL AND s.sheet_status = 'ok'
),
pairs AS (
    SELECT c.upload_id, c.sheet_name, g.upload_id AS previous_upload_id
    FROM good_uploads g JOIN copies c USING (company_id, sheet_name)
    WHERE g.is_current AND (c.uploaded_at, c.upload_id) > (g.uploaded_at, g.upload_id)
      AND (c.acct_year - g.acct_year) * 12 + c.req_month - g.req_month BETWEEN 1 AND 11
    QUALIFY row_number() OVER (
        PARTITION BY g.upload_id ORDER BY c.uploaded_at DESC, c.upload_id DESC
    ) = 1
),
{_PAIR_DIFFERENCES}
SELECT * FROM differences
"""

UPLOAD_HISTORY = """
WITH measured AS (
    SELECT *, abs(size_bytes::HUGEINT) * 10 // 1024 AS tenths,
           abs(size_bytes::HUGEINT) * 10 % 1024 AS rest,
           split_part(string_split(file_name, '/')[-1], '月', 1) AS stem
    FROM uploads
)
SELECT upload_id, row_number() OVER (ORDER BY uploaded_at DESC, upload_id DESC) AS history_row,
       file_name, strftime(uploaded_at, '%Y-%m-%d %H:%M:%S') AS uploaded_text,
       (sign(size_bytes) * (tenths + (rest + tenths % 2 > 512)::INT)::BIGINT * 0.1)::DECIMAL(18, 1)
           AS size_kb,
       if(regexp_full_match(stem, '[0-9]{1,9}'), stem, NULL)::INT AS name_month
FROM measured
"""

MISSING_PERIODS = f"""
WITH {REQUESTS_CTES},
requested AS (
    SELECT *, (acct_year || '-' || req_month || '-01')::DATE AS acct_month FROM requests
    WHERE req_month BETWEEN 1 AND 12 AND acct_year BETWEEN 2000 AND 2100
),
expected AS (
    SELECT company_id,
           unnest(generate_series(min(acct_month), max(acct_month), INTERVAL 1 MONTH))::DATE
               AS acct_month
    FROM requested GROUP BY company_id
),
delivered AS (SELECT * FROM requested SEMI JOIN sheet_rows USING (upload_id, sheet_name))
SELECT company_id, acct_month, count(upload_id) AS upload_count
FROM expected ANTI JOIN delivered USING (company_id, acct_month)
LEFT JOIN requested USING (company_id, acct_month) GROUP BY ALL
"""
