-- V12: empty seed tables.
SELECT 'V12' AS check_id, 'warehouses' AS table_name, 'rows' AS subject, 'warning' AS severity, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM warehouses
UNION ALL
SELECT 'V12' AS check_id, 'cargo_types' AS table_name, 'rows' AS subject, 'warning' AS severity, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM cargo_types
UNION ALL
SELECT 'V12' AS check_id, 'warehouse_cargo' AS table_name, 'rows' AS subject, 'warning' AS severity, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM warehouse_cargo
