"""Reference SQL for queries whose result SQL states directly.

Each constant computes the same rows as the query it is named after, over
the landed tables registered as views under their own names, in DuckDB's
dialect with the session zone at UTC.  Tests run both and compare.
"""

# Silver as SQL: items once per (raw_key, pos), joined with their header,
# fields read from the JSON text, then one row per (symbol, time, run).
SILVER_ROWS = """
WITH items AS (
    SELECT DISTINCT raw_key, pos, item FROM bronze_quotes
), flat AS (
    SELECT
        r.run_id AS pipeline_run_id,
        i.raw_key,
        i.pos,
        upper(json_extract_string(i.item, '$.symbol')) AS asset_symbol,
        json_extract_string(i.item, '$.name') AS asset_name,
        TRY_CAST(json_extract_string(i.item, '$.current_price') AS DOUBLE) AS price_usd,
        TRY_CAST(json_extract_string(i.item, '$.market_cap') AS DOUBLE) AS market_cap,
        TRY_CAST(json_extract_string(i.item, '$.total_volume') AS DOUBLE) AS total_volume,
        TRY_CAST(json_extract_string(i.item, '$.last_updated') AS TIMESTAMPTZ) AS as_of_timestamp
    FROM bronze_runs r JOIN items i ON r.raw_key = i.raw_key
), silver AS (
    SELECT *, CAST(as_of_timestamp AS DATE) AS as_of_date,
        row_number() OVER (
            PARTITION BY asset_symbol, as_of_timestamp, pipeline_run_id ORDER BY pos, raw_key
        ) = 1 AS kept
    FROM flat
)
"""

DAILY_ROWS = SILVER_ROWS + """
, daily AS (
    SELECT asset_symbol, asset_name, as_of_date,
        max(as_of_timestamp) AS latest_timestamp,
        max(price_usd) AS closing_price_usd,
        avg(price_usd) AS avg_price_usd,
        max(market_cap) AS market_cap,
        max(total_volume) AS total_volume,
        count(*) AS records_in_day
    FROM silver WHERE kept
    GROUP BY asset_symbol, asset_name, as_of_date
), prev AS (
    SELECT *, lag(closing_price_usd) OVER (
        PARTITION BY asset_symbol ORDER BY as_of_date ASC NULLS FIRST, asset_name ASC NULLS FIRST
    ) AS previous_closing_price_usd
    FROM daily
)
"""

DAILY_SNAPSHOT = DAILY_ROWS + """
SELECT asset_symbol, asset_name, as_of_date, latest_timestamp, closing_price_usd, avg_price_usd,
    market_cap, total_volume, records_in_day
FROM daily
"""

PREVIOUS_CLOSE = DAILY_ROWS + """
SELECT asset_symbol, asset_name, as_of_date, closing_price_usd, previous_closing_price_usd FROM prev
"""

GOLD_CHANGE = DAILY_ROWS + """
SELECT asset_symbol, asset_name, as_of_date,
    closing_price_usd - previous_closing_price_usd AS daily_change_abs,
    CASE WHEN previous_closing_price_usd <> 0
        THEN (closing_price_usd - previous_closing_price_usd) / previous_closing_price_usd * 100 END
        AS daily_change_pct
FROM prev
"""

SILVER_DEDUP = SILVER_ROWS + """
SELECT r.run_id AS pipeline_run_id,
    coalesce(count(s.pos), 0) AS rows_in,
    coalesce(count(s.pos) FILTER (WHERE s.kept), 0) AS rows_kept
FROM (SELECT DISTINCT run_id FROM bronze_runs) r
LEFT JOIN silver s ON s.pipeline_run_id = r.run_id
GROUP BY r.run_id
"""

LEDGER_RECONCILE = """
WITH files AS (
    SELECT run_id, count(DISTINCT raw_key) AS landed_files, min(raw_key) AS first_key
    FROM bronze_runs GROUP BY run_id
), per_file AS (
    SELECT raw_key, count(DISTINCT pos) AS n FROM bronze_quotes GROUP BY raw_key
), landed AS (
    SELECT f.run_id, f.landed_files, coalesce(p.n, 0) AS landed_count
    FROM files f LEFT JOIN per_file p ON p.raw_key = f.first_key
), j AS (
    SELECT coalesce(l.run_id, g.run_id) AS run_id, l.landed_files, l.landed_count,
        g.record_count AS ledger_count
    FROM landed l FULL OUTER JOIN run_ledger g ON l.run_id = g.run_id
)
SELECT run_id, coalesce(landed_files, 0) AS landed_files, landed_count, ledger_count,
    CASE WHEN landed_files IS NULL THEN 'no_landed_file'
         WHEN ledger_count IS NULL THEN 'no_ledger_row'
         WHEN landed_count <> ledger_count THEN 'count_mismatch' END AS issue
FROM j
WHERE landed_files IS NULL OR ledger_count IS NULL OR landed_count <> ledger_count
"""

RUN_ID_FORMAT = """
SELECT response_id, strftime(fetched_at, '%Y%m%dT%H%M%SZ') AS run_id FROM api_responses
"""

PARTITION_KEY = """
SELECT raw_key,
    'bronze/year=' || strftime(CAST(ingested_at AS TIMESTAMPTZ), '%Y')
    || '/month=' || strftime(CAST(ingested_at AS TIMESTAMPTZ), '%m')
    || '/day=' || strftime(CAST(ingested_at AS TIMESTAMPTZ), '%d')
    || '/run_id=' || run_id || '/' AS partition_key
FROM bronze_runs
"""

SELECT_ASSETS = """
SELECT q.raw_key, q.pos, json_extract_string(q.item, '$.id') AS asset_id
FROM (SELECT DISTINCT raw_key, pos, item FROM bronze_quotes) q
JOIN bronze_runs r ON r.raw_key = q.raw_key
WHERE r.currency = 'usd' AND json_extract_string(q.item, '$.id') IN ('aurelite')
"""
