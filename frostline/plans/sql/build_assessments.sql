-- Every stored day graded for each valid pair of its site.
WITH
    wh AS (SELECT * FROM warehouses QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY line_no DESC) = 1),
    cg AS (SELECT * FROM cargo_types QUALIFY row_number() OVER (PARTITION BY cargo_type_id ORDER BY line_no DESC) = 1),
    pairs AS (
        SELECT DISTINCT b.warehouse_id, b.cargo_type_id, w.location_id
        FROM warehouse_cargo b JOIN wh w USING (warehouse_id)
        WHERE b.warehouse_id IS NOT NULL AND b.cargo_type_id IS NOT NULL
          AND b.cargo_type_id IN (SELECT cargo_type_id FROM cg)
    ),
    actions AS (SELECT risk_level, min(recommended_action) AS recommended_action FROM risk_assessments GROUP BY ALL),
    graded AS (
        SELECT f.forecast_id, p.warehouse_id, p.cargo_type_id, f.location_id, f.forecast_date,
               CASE WHEN f.temp_max_f IS NULL OR c.temp_max_f IS NULL THEN 'Unknown' WHEN f.temp_max_f > c.temp_max_f + 20 THEN 'Very High' WHEN f.temp_max_f > c.temp_max_f + 10 THEN 'High' WHEN f.temp_max_f > c.temp_max_f THEN 'Moderate' ELSE 'Low' END AS temp_risk,
               CASE WHEN f.humidity_avg_pct IS NULL OR c.humidity_max_pct IS NULL THEN 'Unknown' WHEN f.humidity_avg_pct > c.humidity_max_pct + 20 THEN 'Very High' WHEN f.humidity_avg_pct > c.humidity_max_pct + 10 THEN 'High' WHEN f.humidity_avg_pct > c.humidity_max_pct THEN 'Moderate' ELSE 'Low' END AS humidity_risk,
               (SELECT CASE WHEN p IS NULL THEN 'Unknown' WHEN p >= 80 THEN 'Very High' WHEN p >= 60 THEN 'High' WHEN p >= 40 THEN 'Moderate' ELSE 'Low' END FROM (SELECT f.precipitation_prob_pct AS p)) AS precip_risk
        FROM daily_forecasts f
        JOIN pairs p ON p.location_id = f.location_id
        JOIN cg c ON c.cargo_type_id = p.cargo_type_id
    ),
    regrade AS (
        SELECT g.*, ['Unknown', 'Low', 'Moderate', 'High', 'Very High'][greatest(CASE g.temp_risk WHEN 'Very High' THEN 4 WHEN 'High' THEN 3 WHEN 'Moderate' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END, CASE g.humidity_risk WHEN 'Very High' THEN 4 WHEN 'High' THEN 3 WHEN 'Moderate' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END) + 1] AS risk_level
        FROM graded g
    ),
    build AS (
        SELECT r.forecast_id, r.warehouse_id, r.cargo_type_id, r.location_id, r.forecast_date,
               r.temp_risk, r.humidity_risk, r.precip_risk, r.risk_level, coalesce(a.recommended_action, 'No advice is stored for this level.') AS recommended_action
        FROM regrade r LEFT JOIN actions a USING (risk_level)
    )
SELECT * FROM build
