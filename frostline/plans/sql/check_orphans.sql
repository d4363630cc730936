-- V10: bridge ids naming no warehouse or cargo type.
SELECT 'V10' AS check_id, 'warehouse_cargo' AS table_name, 'warehouse_id' AS subject, 'critical' AS severity, CAST(count(*) AS BIGINT) AS violations FROM (SELECT DISTINCT warehouse_id FROM warehouse_cargo WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses))
UNION ALL
SELECT 'V10' AS check_id, 'warehouse_cargo' AS table_name, 'cargo_type_id' AS subject, 'critical' AS severity, CAST(count(*) AS BIGINT) AS violations FROM (SELECT DISTINCT cargo_type_id FROM warehouse_cargo WHERE cargo_type_id IS NOT NULL AND cargo_type_id NOT IN (SELECT cargo_type_id FROM cargo_types))
