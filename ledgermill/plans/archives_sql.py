"""DuckDB reference SQL for the queries in `archives`."""

from ledgermill.plans.common_sql import ARCHIVES_CTES, IMPORTS_CTES

_FILLED_NAMES = """coalesce(full_name, '') AS full_name, coalesce(short_name, '') AS short_name,
       coalesce(if(party_kind = 'customer', parent_name, NULL), '') AS parent_name"""

ARCHIVE_BULK_UPSERT = f"""
WITH {ARCHIVES_CTES}, {IMPORTS_CTES}
SELECT party_kind, party_code, full_name, short_name, parent_name,
       CASE WHEN entry_id IS NULL THEN 'added' WHEN is_last THEN 'updated'
            ELSE 'kept' END AS outcome
FROM imported
"""

IMPORT_BATCH_COUNTS = f"""
WITH {ARCHIVES_CTES}, {IMPORTS_CTES}
SELECT batch_id, party_kind, count(*) FILTER (adds_code) AS imported,
       count(*) FILTER (NOT adds_code) AS updated, count(*) FILTER (adds_code IS NULL) AS rejected
FROM records LEFT JOIN valid_records USING (batch_id, row_no, party_kind) GROUP BY ALL
"""

ARCHIVE_APPLY_EDITS = f"""
WITH {ARCHIVES_CTES},
deciding AS (
    SELECT * FROM archive_edits QUALIFY row_number() OVER (
        PARTITION BY party_kind, party_code ORDER BY edited_at DESC, edit_id DESC
    ) = 1
)
SELECT party_kind, party_code, full_name, coalesce(short_name, '') AS short_name,
       if(party_kind = 'customer', coalesce(parent_name, ''), NULL) AS parent_name,
       edit_id AS last_edit_id
FROM deciding WHERE edit_kind = 'save'
UNION ALL
SELECT party_kind, party_code, full_name, short_name, parent_name, NULL
FROM archives ANTI JOIN deciding USING (party_kind, party_code)
"""

ARCHIVE_EXPORT = f"""
WITH {ARCHIVES_CTES}
SELECT party_kind, party_code,
       row_number() OVER (PARTITION BY party_kind ORDER BY party_code) AS export_row,
       {_FILLED_NAMES}
FROM archives
"""

ARCHIVE_LOOKUP = f"""
WITH {ARCHIVES_CTES}
SELECT party_kind, party_code, entry_id IS NOT NULL AS is_stored, entry_id,
       full_name, short_name, parent_name
FROM (SELECT DISTINCT party_kind, party_code FROM archive_edits)
LEFT JOIN archives USING (party_kind, party_code)
"""

ARCHIVE_SEARCH = f"""
WITH {ARCHIVES_CTES}
SELECT term_id, party_code, party_kind, full_name
FROM search_terms JOIN archives USING (party_kind)
WHERE contains(lower(concat(party_code, full_name, short_name, parent_name)), lower(term))
"""

ARCHIVE_CHANGE_HISTORY = f"""
WITH {ARCHIVES_CTES},
events AS (
    SELECT party_kind, party_code, edit_kind, edited_at, edit_id, {_FILLED_NAMES}
    FROM (
        SELECT DISTINCT * FROM archive_edits
        UNION ALL BY NAME
        SELECT *, 'save' AS edit_kind FROM archives
    )
),
effective AS (
    SELECT *, if(edit_kind = 'save', [full_name, short_name, parent_name], NULL) AS names
    FROM events
    QUALIFY names IS DISTINCT FROM lag(names) OVER (
        PARTITION BY party_kind, party_code ORDER BY edited_at NULLS FIRST, edit_id
    )
)
SELECT party_kind, party_code, count(names) OVER same_code AS version_no,
       full_name, short_name, parent_name, edited_at AS valid_from,
       lead(edited_at) OVER same_code AS valid_to
FROM effective
WINDOW same_code AS (PARTITION BY party_kind, party_code ORDER BY edited_at NULLS FIRST, edit_id)
QUALIFY edit_kind = 'save'
"""

ARCHIVE_MONTHLY_GROWTH = f"""
WITH {ARCHIVES_CTES}, {IMPORTS_CTES},
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(received_at)), max(received_at), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM import_rows
),
additions AS (
    SELECT party_kind, date_trunc('month', received_at) AS added_in
    FROM valid_records WHERE adds_code
    UNION ALL
    SELECT party_kind, '-infinity'::TIMESTAMP FROM archives
)
SELECT party_kind, month_start, count(*) FILTER (added_in = month_start) AS added_count,
       count(*) FILTER (added_in <= month_start) AS total_count
FROM (SELECT *, unnest(['customer', 'supplier']) AS party_kind FROM months)
LEFT JOIN additions USING (party_kind) GROUP BY ALL
"""
