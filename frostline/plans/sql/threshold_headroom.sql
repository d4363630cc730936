-- Per cargo type and day: sites storing it and the smallest margins to its limits.
WITH wh AS (
    SELECT * FROM warehouses QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY line_no DESC) = 1
), cg AS (
    SELECT * FROM cargo_types QUALIFY row_number() OVER (PARTITION BY cargo_type_id ORDER BY line_no DESC) = 1
), site_cargo AS (
    SELECT DISTINCT w.location_id, b.cargo_type_id
    FROM warehouse_cargo b JOIN wh w USING (warehouse_id)
    WHERE b.warehouse_id IS NOT NULL AND b.cargo_type_id IS NOT NULL
      AND b.cargo_type_id IN (SELECT cargo_type_id FROM cg)
)
SELECT s.cargo_type_id, f.forecast_date, count(*) AS sites,
       CAST(min(c.temp_max_f - f.temp_max_f) AS DECIMAL(6,2)) AS min_temp_headroom,
       CAST(min(c.humidity_max_pct - f.humidity_avg_pct) AS DECIMAL(6,2)) AS min_humidity_headroom
FROM daily_forecasts f
JOIN site_cargo s ON s.location_id = f.location_id
JOIN cg c ON c.cargo_type_id = s.cargo_type_id
GROUP BY s.cargo_type_id, f.forecast_date
