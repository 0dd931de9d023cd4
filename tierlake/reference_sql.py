"""DuckDB SQL stating what some jobs return, over the input tables registered
as views under their own names.  The tests compare each job with its
statement; jobs whose result plain SQL cannot state have none."""

QUARANTINE_RATE = """
SELECT pipeline_name, SUM(rows_read) AS processed, SUM(rows_rejected) AS rejected,
       CASE WHEN SUM(rows_read) > 0
            THEN ROUND(CAST(SUM(rows_rejected) AS DOUBLE) / SUM(rows_read) * 100.0, 2) ELSE 0.0 END
         AS quarantine_rate
FROM pipeline_runs GROUP BY pipeline_name
"""

SPAN_DURATIONS = """
SELECT span_name, COUNT(*) AS spans,
       COUNT(*) FILTER (WHERE end_ts IS NULL) AS open_spans,
       COUNT(*) FILTER (WHERE status = 'ERROR') AS error_spans,
       SUM((epoch_us(end_ts) - epoch_us(start_ts)) / 1000.0) AS total_ms,
       AVG((epoch_us(end_ts) - epoch_us(start_ts)) / 1000.0) AS mean_ms,
       MAX((epoch_us(end_ts) - epoch_us(start_ts)) / 1000.0) AS max_ms
FROM trace_spans GROUP BY span_name
"""

ROW_COUNT_CHECK = """
SELECT 'trips' AS table_name, s.n AS source_count, t.n AS target_count, t.n - s.n AS difference,
       t.n = s.n AS matches
FROM (SELECT COUNT(*) AS n FROM legacy_trips) s, (SELECT COUNT(*) AS n FROM migrated_trips) t
"""

CHECK_UNIQUE_KEYS = """
SELECT 'trip_key:unique' AS rule_name, 'VendorID,tpep_pickup_datetime,PULocationID,DOLocationID' AS "column",
       n - k = 0 AS passed, n AS total_records, n - k AS failed_records, 'ERR_DUPLICATE_KEY' AS error_code
FROM (SELECT COUNT(*) AS n FROM trip_feed),
     (SELECT COUNT(*) AS k FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID
                                 FROM trip_feed))
"""

CHECK_REFERENCE = """
SELECT 'PULocationID:reference' AS rule_name, 'PULocationID' AS "column", COUNT(*) FILTER (WHERE z.location_id IS NULL) = 0 AS passed,
       COUNT(*) AS total_records, COUNT(*) FILTER (WHERE z.location_id IS NULL) AS failed_records,
       'ERR_FOREIGN_KEY_VIOLATION' AS error_code
FROM trip_feed f LEFT JOIN (SELECT DISTINCT location_id FROM taxi_zones) z ON f.PULocationID = z.location_id
"""

PROFILE_TABLE = """
SELECT 'trip_feed' AS dataset_name, n AS row_count, 22 AS column_count, n - d AS duplicate_rows,
       CASE WHEN n > 0 THEN ROUND(CAST(n - d AS DOUBLE) / n * 100.0, 2) ELSE 0.0 END AS duplicate_pct
FROM (SELECT COUNT(*) AS n FROM trip_feed), (SELECT COUNT(*) AS d FROM (SELECT DISTINCT * FROM trip_feed))
"""

ORPHAN_COUNT = """
SELECT 'pickup_location_id' AS child_column, 'taxi_zones.location_id' AS parent, COUNT(*) AS orphans
FROM migrated_trips m WHERE pickup_location_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.location_id = m.pickup_location_id)
UNION ALL
SELECT 'dropoff_location_id', 'taxi_zones.location_id', COUNT(*)
FROM migrated_trips m WHERE dropoff_location_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.location_id = m.dropoff_location_id)
UNION ALL
SELECT 'vendor_id', 'fleet_operators.vendor_id', COUNT(*)
FROM migrated_trips m WHERE vendor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fleet_operators v WHERE v.vendor_id = m.vendor_id)
"""

PAYLOAD_CHECKS = """
WITH m AS (SELECT payload_uri, COUNT(*) AS manifests,
                  bool_or(upper(trim(status)) = 'SUCCESS') AS succeeded, MAX(payload_bytes) AS declared_bytes
           FROM feed_manifests GROUP BY payload_uri),
     f AS (SELECT source_file AS payload_uri, COUNT(*) AS feed_rows FROM trip_feed GROUP BY source_file)
SELECT COALESCE(m.payload_uri, f.payload_uri) AS payload_uri, COALESCE(m.manifests, 0) AS manifests,
       m.succeeded, m.declared_bytes, COALESCE(f.feed_rows, 0) AS feed_rows,
       CASE WHEN m.manifests IS NULL THEN 'unannounced' WHEN m.declared_bytes = 0 THEN 'empty'
            WHEN COALESCE(f.feed_rows, 0) = 0 THEN 'missing' WHEN NOT m.succeeded THEN 'failed' END AS problem
FROM m FULL OUTER JOIN f ON m.payload_uri = f.payload_uri
"""

CATALOG_INVENTORY = """
SELECT database_name, table_name, MAX(table_type) AS table_type, MAX(engine) AS engine,
       MAX(table_rows) AS table_rows, MAX(data_length) + MAX(index_length) AS total_bytes,
       COUNT(DISTINCT ordinal_position) AS column_count, COUNT(DISTINCT index_name) AS index_count,
       COUNT(DISTINCT CASE WHEN referenced_table IS NOT NULL THEN ordinal_position END) AS foreign_keys,
       COALESCE(bool_or(extra = 'auto_increment'), false) AS auto_increment
FROM catalog_columns GROUP BY database_name, table_name ORDER BY database_name, table_name
"""

COMPATIBILITY_SCORES = """
WITH c AS (
  SELECT database_name,
         COUNT(DISTINCT CASE WHEN table_type = 'BASE TABLE' THEN table_name END) AS tables,
         COUNT(DISTINCT CASE WHEN table_type = 'BASE TABLE' AND upper(engine) = 'MYISAM' THEN table_name END)
           AS myisam_tables,
         COUNT(DISTINCT CASE WHEN upper(index_type) = 'FULLTEXT' THEN table_name || chr(0) || index_name END)
           AS fulltext_indexes,
         COUNT(DISTINCT CASE WHEN lower(column_type) LIKE '%zerofill%' THEN table_name || chr(0) || ordinal_position END)
           AS zerofill_columns,
         COUNT(DISTINCT CASE WHEN lower(extra) LIKE '%on update%' THEN table_name || chr(0) || ordinal_position END)
           AS on_update_columns
  FROM catalog_columns GROUP BY database_name)
SELECT *, GREATEST(0.0, 100.0 - (5.0 * myisam_tables + 3.0 * fulltext_indexes + 1.0 * zerofill_columns
                                 + 2.0 * on_update_columns)) AS score,
       0.5 * tables + 4.0 * myisam_tables + 2.0 * fulltext_indexes + 0.5 * zerofill_columns
         + 1.0 * on_update_columns AS effort_hours
FROM c
"""

QUERIES: dict[str, str] = {
    "quarantine_rate": QUARANTINE_RATE,
    "span_durations": SPAN_DURATIONS,
    "row_count_check": ROW_COUNT_CHECK,
    "check_unique_keys": CHECK_UNIQUE_KEYS,
    "check_reference": CHECK_REFERENCE,
    "profile_table": PROFILE_TABLE,
    "orphan_count": ORPHAN_COUNT,
    "catalog_inventory": CATALOG_INVENTORY,
    "compatibility_scores": COMPATIBILITY_SCORES,
}
