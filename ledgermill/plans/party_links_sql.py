"""DuckDB SQL equivalents of the queries in `party_links`."""

from ledgermill.plans.common_sql import ARCHIVES_CTES, STORED_LINES_CTES, total

_PARENTS_CTES = """
parents AS (
    SELECT c.party_code, arg_min(p.party_code, p.entry_id) AS parent_code
    FROM customer_archive c JOIN customer_archive p ON p.full_name = c.parent_name
    WHERE c.parent_name NOT IN ('', c.full_name) GROUP BY ALL
)"""

ULTIMATE_PARENT = f"""
WITH RECURSIVE {_PARENTS_CTES},
placed(party_code, top_code, group_name, depth) AS (
    SELECT party_code, party_code, coalesce(nullif(parent_name, ''), full_name), 0
    FROM customer_archive ANTI JOIN parents USING (party_code)
    UNION ALL
    SELECT parents.party_code, top_code, group_name, depth + 1
    FROM placed JOIN parents ON parent_code = placed.party_code
)
SELECT party_code, top_code, group_name, depth, top_code IS NULL AS in_loop
FROM customer_archive LEFT JOIN placed USING (party_code)
"""

GROUP_RECEIVABLES = f"""
WITH RECURSIVE {STORED_LINES_CTES}, {ARCHIVES_CTES}, {_PARENTS_CTES},
own AS (
    SELECT party_code, {total("gross_total")} AS own_gross
    FROM customer_archive LEFT JOIN customer_codes USING (party_code)
    LEFT JOIN sales USING (party_name) GROUP BY ALL
),
reached(member_code, member_gross, party_code) AS (
    SELECT party_code, own_gross, party_code FROM own
    UNION
    SELECT member_code, member_gross, parent_code FROM reached JOIN parents USING (party_code)
)
SELECT party_code, own_gross, count(*) AS member_count, {total("member_gross")} AS group_gross
FROM own JOIN reached USING (party_code) GROUP BY ALL
"""

ALIAS_CLUSTERS = f"""
WITH RECURSIVE {ARCHIVES_CTES},
links AS (
    SELECT DISTINCT a.party_code, b.party_code AS linked_code
    FROM aliases a JOIN aliases b USING (party_kind, party_name) WHERE party_kind = 'customer'
),
reached(origin_id, origin_code, party_code) AS (
    SELECT entry_id, party_code, party_code FROM customer_archive
    UNION
    SELECT origin_id, origin_code, linked_code FROM reached JOIN links USING (party_code)
)
SELECT party_code, arg_min(origin_code, origin_id) AS cluster_code, count(*) AS cluster_size
FROM reached GROUP BY ALL
"""
