-- Current warehouses merged with the last correction line per id (supplied nulls win).
WITH cur AS (
    SELECT * FROM warehouses QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY line_no DESC) = 1
), chg AS (
    SELECT * FROM warehouse_changes QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY line_no DESC) = 1
)
SELECT coalesce(c.warehouse_id, x.warehouse_id) AS warehouse_id,
       CASE WHEN x.warehouse_id IS NOT NULL THEN x.warehouse_name ELSE c.warehouse_name END AS warehouse_name,
       CASE WHEN x.warehouse_id IS NOT NULL THEN x.street_address ELSE c.street_address END AS street_address,
       c.location_id
FROM cur c FULL OUTER JOIN chg x ON c.warehouse_id = x.warehouse_id
