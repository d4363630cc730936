-- Bridge pairs naming a missing warehouse or cargo type.
SELECT warehouse_id, cargo_type_id,
       warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses) AS orphan_warehouse,
       cargo_type_id IS NOT NULL AND cargo_type_id NOT IN (SELECT cargo_type_id FROM cargo_types) AS orphan_cargo,
       count(*) AS rows
FROM warehouse_cargo
GROUP BY warehouse_id, cargo_type_id
HAVING (warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses))
    OR (cargo_type_id IS NOT NULL AND cargo_type_id NOT IN (SELECT cargo_type_id FROM cargo_types))
