"""Equivalent DuckDB SQL for the queries in `sheets`."""

from ledgermill.plans.common_sql import NUMBER_PATTERN, SHEETS_CTES, total

_LINE_COLUMNS = (
    "party_name, invoice_date, invoice_count, invoice_no, "
    "gross_total, net_amount, tax_amount, remark"
)

SHEET_SECTIONS = f"""
WITH {SHEETS_CTES}
SELECT upload_id, sheet_name, invoice_type, start_row, end_row, header_row FROM sections
"""

INVOICE_SPLIT = f"""
WITH {SHEETS_CTES}
SELECT upload_id, sheet_name, row_idx, invoice_type, {_LINE_COLUMNS} FROM booked
"""

INVOICE_SPLIT_PREVIOUS_MONTH = f"""
WITH {SHEETS_CTES},
wanted AS (
    SELECT upload_id, (req_month + 10) % 12 + 1 AS sheet_month, sheet_month || '月' AS sheet_name
    FROM uploads WHERE req_month BETWEEN 1 AND 12
)
SELECT upload_id, row_idx, concat_ws(':', upload_id, sheet_month, row_idx) AS line_uid,
       {_LINE_COLUMNS}, invoice_type, sheet_month
FROM sheet_lines JOIN wanted USING (upload_id, sheet_name)
"""

SHEET_PROFILE = """
WITH cell_rows AS (
    SELECT upload_id, sheet_name, row_idx, unnest(cells) AS cell,
           generate_subscripts(cells, 1) AS place
    FROM sheet_rows
)
SELECT upload_id, sheet_name,
       coalesce(max(row_idx::BIGINT + 1) FILTER (cell.v <> ''), 0) AS row_count,
       coalesce(max(place) FILTER (cell.v <> ''), 0)::INT AS column_count,
       row_count - count(DISTINCT row_idx) FILTER (cell.v <> '') AS blank_rows,
       count(*) FILTER (cell.v <> '') AS used_cells,
       count(*) FILTER (cell.fill <> '') AS filled_cells
FROM (SELECT DISTINCT upload_id, sheet_name FROM sheet_rows)
LEFT JOIN cell_rows USING (upload_id, sheet_name) GROUP BY upload_id, sheet_name
"""

HEADER_LAYOUTS = f"""
WITH {SHEETS_CTES},
layouts AS (
    SELECT upload_id, invoice_type,
           list_max(list_transform(headings, lambda h, i: if(h IS NULL, 0, i))) AS width,
           array_to_string(list_transform(headings[:width], lambda h: coalesce(h, '')), '|')
               AS layout
    FROM sections WHERE header_row IS NOT NULL
)
SELECT invoice_type, layout, count(*) AS section_count, count(DISTINCT upload_id) AS upload_count,
       coalesce(array_to_string(list_filter(
           ['发票张数', '发票号', '单票合计', '金额', '税额', '备注'],
           lambda h: NOT contains('|' || layout || '|', '|' || h || '|')
       ), '|'), '') AS missing_headings,
       split_part(layout, '|', 6) = '金额' AS net_in_sixth
FROM layouts GROUP BY invoice_type, layout
"""

SHEET_ROW_ACCOUNTING = f"""
WITH {SHEETS_CTES},
inside AS (SELECT * EXCLUDE (end_row) FROM body WHERE row_idx <= end_row)
SELECT upload_id, sheet_name, invoice_type, (end_row - header_row)::BIGINT AS body_rows,
       body_rows - count(party_name) AS unnamed_rows,
       count(*) FILTER (has_keyword) AS summary_rows,
       count(*) FILTER (NOT has_keyword AND marked) AS marked_rows,
       count(*) FILTER (NOT has_keyword AND NOT marked) AS kept_rows
FROM splittable LEFT JOIN inside USING (upload_id, sheet_name, invoice_type)
GROUP BY upload_id, sheet_name, invoice_type, body_rows
"""

COLOUR_MARKED_LINES = f"""
WITH {SHEETS_CTES}
SELECT upload_id, sheet_name, row_idx, invoice_type, party_name, invoice_no, gross_total, fill,
       CASE right(fill, 6) WHEN 'FFFF00' THEN 'yellow' WHEN '92D050' THEN 'green'
            ELSE 'other' END AS colour
FROM sheet_lines WHERE marked
"""

MEASURE_REJECTS = f"""
WITH {SHEETS_CTES},
measures(measure_name, heading) AS (
    VALUES ('invoice_count', '发票张数'), ('gross_total', '单票合计'), ('net_amount', '金额'),
           ('tax_amount', '税额')
)
SELECT upload_id, sheet_name, row_idx, measure_name, invoice_type, party_name,
       texts[list_position(headings, heading)] AS cell_text
FROM booked JOIN measures ON list_contains(headings, heading)
WHERE NOT regexp_full_match(cell_text, {NUMBER_PATTERN})
"""

OVERLOOKED_LINES = f"""
WITH {SHEETS_CTES}
SELECT upload_id, sheet_name, row_idx, invoice_type,
       CASE WHEN row_idx > end_row THEN 'after_end' WHEN party_name IS NULL THEN 'unnamed'
            WHEN has_keyword THEN 'keyword' END AS reason,
       party_name, invoice_no, gross_total
FROM body
WHERE reason IS NOT NULL AND gross_total IS NOT NULL
  AND coalesce(invoice_date, invoice_no) IS NOT NULL
"""

SUBTOTAL_RECONCILIATION = f"""
WITH {SHEETS_CTES},
flagged AS (
    SELECT *, has_keyword IS TRUE AND coalesce(invoice_date, invoice_no) IS NULL AS is_subtotal
    FROM body WHERE row_idx - 1 <= end_row
),
stretches AS (
    SELECT *, count(*) FILTER (is_subtotal) OVER (
        PARTITION BY upload_id, sheet_name, invoice_type ORDER BY row_idx DESC
    ) AS stretch
    FROM flagged
)
SELECT upload_id, sheet_name, max(row_idx) AS row_idx, invoice_type,
       max(gross_total) FILTER (is_subtotal) AS stated_gross,
       {total("gross_total", "NOT is_subtotal")} AS computed_gross,
       (stated_gross - computed_gross)::DECIMAL(28, 2) AS difference,
       coalesce(difference = 0, false) AS agrees
FROM stretches WHERE stretch > 0 GROUP BY upload_id, sheet_name, invoice_type, stretch
"""
