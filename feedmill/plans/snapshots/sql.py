"""DuckDB reference queries for the snapshot jobs."""

from feedmill.plans.sql_terms import integer, md5_shard

OLDEST_EXTRACT = """(
    SELECT * EXCLUDE extract_no FROM account_extracts
    QUALIFY extract_no = min(extract_no) OVER ())"""

LATEST_EXTRACT = """(
    SELECT * EXCLUDE extract_no FROM account_extracts
    QUALIFY extract_no = max(extract_no) OVER ())"""

_EXTRACT_SEQUENCE = """(
    SELECT extract_no, row_number() OVER in_order AS step,
        lead(extract_no) OVER in_order AS next_no
    FROM (SELECT DISTINCT extract_no FROM account_extracts)
    WINDOW in_order AS (ORDER BY extract_no))"""

INITIAL_LOAD = f"SELECT *, '0' AS table_version FROM {OLDEST_EXTRACT}"

ALL_VERSIONS = """
    SELECT (dense_rank() OVER (ORDER BY extract_no) - 1)::VARCHAR AS table_version,
        extract_no = max(extract_no) OVER () AS is_published, * EXCLUDE extract_no
    FROM account_extracts"""

_EXTRACT_COUNT = "(SELECT count(DISTINCT extract_no) FROM account_extracts)"

RESTORED_AND_LATEST = f"""
    SELECT {_EXTRACT_COUNT}::VARCHAR AS table_version, true AS is_published, * FROM {OLDEST_EXTRACT}
    UNION ALL SELECT ({_EXTRACT_COUNT} - 1)::VARCHAR, false, * FROM {LATEST_EXTRACT}"""

_EMPTY_TEXT_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in ("holder", "plan_name", "remark", "fax", "legacy_code", "referral_code")
)

FORMAT_ROUND_TRIP = f"""
    SELECT unnest(['parquet', 'json']) AS file_format, * FROM {LATEST_EXTRACT}
    UNION ALL SELECT 'csv', * REPLACE ({_EMPTY_TEXT_AS_NULL}) FROM {LATEST_EXTRACT}"""

PARTITIONED = (
    f"SELECT * REPLACE (nullif(plan_name, '') AS plan_name) FROM {LATEST_EXTRACT}"
)

VISIBLE_ROWS_BY_ATTEMPT = f"""
    SELECT unnest([2, 3]) AS attempt, '0' AS table_version, account_id, holder, balance
    FROM {OLDEST_EXTRACT}
    UNION ALL SELECT 4, '1', account_id, holder, balance FROM {LATEST_EXTRACT}"""

_CHANGED_COLUMNS = ", ".join(
    f"if(earlier.{name} IS DISTINCT FROM later.{name}, '{name}', NULL)"
    for name in "org_id holder plan_name balance is_active opened_on updated_at remark fax".split()
)

VERSION_DIFF = f"""
    WITH extracts AS (FROM account_extracts JOIN {_EXTRACT_SEQUENCE} USING (extract_no))
    SELECT coalesce(later.extract_no, earlier.next_no) AS extract_no,
        coalesce(later.account_id, earlier.account_id) AS account_id,
        CASE WHEN earlier.account_id IS NULL THEN 'insert'
            WHEN later.account_id IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
        if(change_kind = 'update', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns
    FROM (FROM extracts WHERE next_no IS NOT NULL) earlier
    FULL JOIN (FROM extracts WHERE step > 1) later
        ON later.account_id = earlier.account_id AND later.extract_no = earlier.next_no
    WHERE changed_columns IS DISTINCT FROM ''"""

ROW_HISTORY = f"""
    SELECT account_id, min(extract_no) AS valid_from, arg_max_null(next_no, step) AS valid_to,
        org_id, plan_name, balance, is_active
    FROM (
        SELECT *, step - row_number() OVER (
            PARTITION BY account_id, org_id, plan_name, balance, is_active ORDER BY step) AS run
        FROM account_extracts JOIN {_EXTRACT_SEQUENCE} USING (extract_no))
    GROUP BY account_id, org_id, plan_name, balance, is_active, run"""

RUN_PLAN = f"""
    SELECT s.table_name AS source_table, {md5_shard("s.table_name", 7)} AS job_index,
        'lake_' || s.table_name[5:] AS target_table, 'temp_' || target_table AS temp_table,
        CASE WHEN t.table_name IS NULL THEN 'create'
            WHEN t.version IS NULL THEN 'error' ELSE 'refresh' END AS next_action,
        if(t.table_name IS NULL, 0, t.version + 1)::VARCHAR AS next_version,
        'lake/' || target_table || '/version_' || next_version || '/' AS next_path
    FROM catalog_entries s
    LEFT JOIN (SELECT table_name, {integer("table_version")} AS version FROM catalog_entries) t
        ON t.table_name = 'lake_' || s.table_name[5:]
    WHERE starts_with(s.table_name, 'src_')"""

SCHEMA_DRIFT = """
    WITH
    pairs AS (
        SELECT table_name AS source_table, 'lake_' || table_name[5:] AS target_table
        FROM catalog_entries
        WHERE starts_with(table_name, 'src_')
            AND target_table IN (SELECT table_name FROM catalog_entries)),
    entries AS (
        SELECT table_name, entry.col_name, arg_max_null(entry.col_type, position) AS col_type
        FROM (
            SELECT table_name, unnest(column_list) AS entry,
                generate_subscripts(column_list, 1) AS position
            FROM catalog_entries)
        WHERE entry.col_name IS NOT NULL GROUP BY ALL)
    SELECT source_table, col_name,
        CASE WHEN t.table_name IS NULL THEN 'added' WHEN s.table_name IS NULL THEN 'removed'
            WHEN lower(s.col_type) IS DISTINCT FROM lower(t.col_type) THEN 'retyped'
            END AS change_kind,
        s.col_type AS source_type, t.col_type AS target_type
    FROM (FROM pairs JOIN entries ON table_name = source_table) s
    FULL JOIN (FROM pairs JOIN entries ON table_name = target_table) t
        USING (source_table, col_name)
    WHERE change_kind IS NOT NULL"""

COPY_ERRORS = f"""
    WITH
    listing AS (SELECT *, {integer("table_version")} AS version FROM catalog_entries),
    copies AS (SELECT table_name AS copy, * FROM listing WHERE starts_with(table_name, 'lake_'))
    SELECT copy AS target_table, 'no source' AS fault FROM copies
    WHERE 'src_' || copy[6:] NOT IN (SELECT table_name FROM listing)
    UNION ALL SELECT copy, 'unknown format' FROM copies
    WHERE (lower(classification) IN ('parquet', 'csv', 'json')) IS NOT TRUE
    UNION ALL SELECT copy, 'unreadable version' FROM copies WHERE version IS NULL
    UNION ALL SELECT copy, 'wrong folder' FROM copies
    WHERE version IS NOT NULL AND ends_with(storage_path, '/version_' || version || '/') IS NOT TRUE
    UNION ALL SELECT copy, 'unfinished load'
    FROM copies JOIN listing t ON t.table_name = 'temp_' || copy AND t.version > copies.version"""

CSV_RECONCILIATION = f"""
    SELECT column_name, source_values, copy_values, source_values = copy_values AS is_equal
    FROM (SELECT count(COLUMNS(*)) FROM {LATEST_EXTRACT})
        UNPIVOT (source_values FOR column_name IN (COLUMNS(*))) AS before
    JOIN (
        SELECT count(COLUMNS(*))
        FROM (SELECT * REPLACE ({_EMPTY_TEXT_AS_NULL}) FROM {LATEST_EXTRACT})
    ) UNPIVOT (copy_values FOR column_name IN (COLUMNS(*))) AS after USING (column_name)"""

INCREMENTAL_COPY = """
    SELECT * EXCLUDE (extract_no, bookmark), extract_no AS loaded_from
    FROM account_extracts JOIN (
        SELECT extract_no, max(max(updated_at)) OVER (
            ORDER BY extract_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bookmark
        FROM account_extracts GROUP BY extract_no
    ) USING (extract_no)
    WHERE coalesce(updated_at > bookmark, true)
    QUALIFY extract_no = max(extract_no) OVER (PARTITION BY account_id)"""
