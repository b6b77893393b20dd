"""DuckDB SQL equivalents of the queries in `matching`."""

from ledgermill.plans.common_sql import (
    ARCHIVES_CTES,
    IMPORTS_CTES,
    STORED_LINES_CTES,
    total,
)


def _build_code_match_query(party_kind: str) -> str:
    return f"""
WITH {STORED_LINES_CTES}, {ARCHIVES_CTES}
SELECT party_name, coalesce(party_code, '') AS {party_kind}_code,
       CASE party_name WHEN full_name THEN 'full_name' WHEN short_name THEN 'short_name'
            WHEN parent_name THEN 'parent_name' END AS matched_on,
       coalesce(candidate_count, 0) AS candidate_count
FROM (SELECT DISTINCT party_kind, party_name FROM lines WHERE party_kind = '{party_kind}')
LEFT JOIN winners USING (party_kind, party_name)
"""


CUSTOMER_CODE_MATCH = _build_code_match_query("customer")
SUPPLIER_CODE_MATCH = _build_code_match_query("supplier")

UNMATCHED_CUSTOMERS = f"""
WITH {STORED_LINES_CTES}, {ARCHIVES_CTES}
SELECT company_id, acct_month, party_name, gross_total, net_amount, tax_amount,
       row_number() OVER (PARTITION BY company_id, acct_month ORDER BY gross_rank) AS gross_rank
FROM receivables ANTI JOIN customer_codes USING (party_name)
"""

UNMATCHED_BACKLOG = f"""
WITH {STORED_LINES_CTES}, {ARCHIVES_CTES},
backlog AS (
    SELECT party_kind, party_name, count(*) AS line_count,
           count(DISTINCT company_id) AS company_count, min(acct_month) AS first_month,
           max(acct_month) AS last_month, {total("gross_total")} AS gross_total
    FROM lines ANTI JOIN aliases USING (party_kind, party_name) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY party_kind ORDER BY gross_total DESC, party_name)
    AS backlog_rank
FROM backlog
"""

AMBIGUOUS_ALIASES = f"""
WITH {ARCHIVES_CTES}
SELECT party_kind, party_name AS alias_name, candidate_count AS entry_count,
       party_code AS chosen_code, coalesce(bearers, 0) AS full_name_count,
       bearers IS NOT NULL AND full_name <> party_name AS shadowed
FROM winners LEFT JOIN (
    SELECT party_kind, full_name AS party_name, count(*) AS bearers FROM archives GROUP BY ALL
) USING (party_kind, party_name)
WHERE candidate_count > 1
"""

REMATCH_AFTER_IMPORT = f"""
WITH {STORED_LINES_CTES}, {ARCHIVES_CTES}, {IMPORTS_CTES},
new_aliases AS (
    SELECT unnest([full_name, short_name, parent_name]) AS party_name, party_code, entry_id, added
    FROM imported LEFT JOIN (
        SELECT party_kind, party_code, turn AS added FROM valid_records WHERE adds_code
    ) USING (party_kind, party_code)
    WHERE party_kind = 'customer'
),
new_codes AS (
    SELECT party_name, first(party_code ORDER BY entry_id NULLS LAST, added) AS new_code
    FROM new_aliases WHERE party_name <> '' GROUP BY ALL
)
SELECT party_name, party_code AS old_code, new_code,
       CASE WHEN party_code IS NULL THEN 'gained' WHEN new_code IS NULL THEN 'lost'
            ELSE 'moved' END AS change_kind,
       count(*) AS voucher_count
FROM receivables LEFT JOIN customer_codes USING (party_name) LEFT JOIN new_codes USING (party_name)
WHERE party_code IS DISTINCT FROM new_code GROUP BY ALL
"""

CUSTOMER_CODE_AS_OF = f"""
WITH {STORED_LINES_CTES},
events AS (
    SELECT *, row_number() OVER (ORDER BY edited_at, edit_id) AS turn FROM (
        SELECT DISTINCT * FROM archive_edits WHERE party_kind = 'customer'
        UNION ALL BY NAME
        SELECT *, entry_id AS edit_id, 'save' AS edit_kind, '-infinity'::TIMESTAMP AS edited_at
        FROM customer_archive
    )
),
lives AS (
    SELECT *, count(*) FILTER (edit_kind = 'delete') OVER same_code AS life,
           coalesce(lead(edited_at) OVER same_code, 'infinity') AS ended_at
    FROM events WINDOW same_code AS (PARTITION BY party_code ORDER BY turn)
),
claims AS (
    SELECT unnest([full_name, short_name, parent_name]) AS alias_name, party_code, edited_at,
           ended_at, min(turn) OVER (PARTITION BY party_code, life) AS place
    FROM lives WHERE edit_kind = 'save'
)
SELECT line_id, coalesce(arg_min(party_code, place), '') AS customer_code
FROM sales LEFT JOIN claims
  ON alias_name = nullif(party_name, '') AND edited_at <= loaded_at AND loaded_at < ended_at
GROUP BY ALL
"""
