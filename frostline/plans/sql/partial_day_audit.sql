-- Assessed site days whose graded pairs differ from the pairs the bridge expects.
WITH
    wh AS (SELECT * FROM warehouses QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY line_no DESC) = 1),
    cg AS (SELECT * FROM cargo_types QUALIFY row_number() OVER (PARTITION BY cargo_type_id ORDER BY line_no DESC) = 1),
    pairs AS (
        SELECT DISTINCT b.warehouse_id, b.cargo_type_id, w.location_id
        FROM warehouse_cargo b JOIN wh w USING (warehouse_id)
        WHERE b.warehouse_id IS NOT NULL AND b.cargo_type_id IS NOT NULL
          AND b.cargo_type_id IN (SELECT cargo_type_id FROM cg)
    ),
    days AS (
        SELECT DISTINCT r.location_id, r.forecast_date FROM risk_assessments r
        WHERE EXISTS (SELECT 1 FROM daily_forecasts f WHERE f.location_id = r.location_id AND f.forecast_date = r.forecast_date)
    ),
    assessed AS (
        SELECT r.location_id, r.forecast_date, r.warehouse_id, r.cargo_type_id, count(*) AS n
        FROM risk_assessments r JOIN days USING (location_id, forecast_date) GROUP BY ALL
    ),
    expected AS (
        SELECT d.location_id, d.forecast_date, p.warehouse_id, p.cargo_type_id
        FROM days d JOIN pairs p ON p.location_id = d.location_id
    ),
    joined AS (
        SELECT coalesce(a.location_id, e.location_id) AS location_id,
               coalesce(a.forecast_date, e.forecast_date) AS forecast_date,
               a.n, e.warehouse_id IS NOT NULL AS is_expected
        FROM assessed a FULL OUTER JOIN expected e
          ON a.location_id = e.location_id AND a.forecast_date = e.forecast_date
         AND a.warehouse_id = e.warehouse_id AND a.cargo_type_id = e.cargo_type_id
    ),
    per_day AS (
        SELECT location_id, forecast_date,
               count(*) FILTER (WHERE n IS NOT NULL) AS assessed_pairs,
               count(*) FILTER (WHERE is_expected) AS expected_pairs,
               count(*) FILTER (WHERE n IS NULL) AS missing_pairs,
               count(*) FILTER (WHERE NOT is_expected) AS extra_pairs,
               coalesce(sum(n - 1), 0) AS repeated_rows
        FROM joined GROUP BY ALL
    )
SELECT * FROM per_day WHERE missing_pairs > 0 OR extra_pairs > 0
