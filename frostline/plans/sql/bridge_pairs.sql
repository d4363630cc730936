-- Distinct bridge pairs with both keys present.
SELECT DISTINCT warehouse_id, cargo_type_id FROM warehouse_cargo
WHERE warehouse_id IS NOT NULL AND cargo_type_id IS NOT NULL
