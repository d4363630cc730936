-- Warehouse and cargo ids on two or more seed lines, with the winning line.
SELECT 'warehouses' AS table_name, warehouse_id AS id, count(*) AS lines, max(line_no) AS winning_line_no
FROM warehouses GROUP BY warehouse_id HAVING count(*) >= 2
UNION ALL
SELECT 'cargo_types', cargo_type_id, count(*), max(line_no)
FROM cargo_types GROUP BY cargo_type_id HAVING count(*) >= 2
