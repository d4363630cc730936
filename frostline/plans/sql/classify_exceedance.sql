-- Every stored forecast day graded against every current cargo type.
WITH cg AS (SELECT * FROM cargo_types QUALIFY row_number() OVER (PARTITION BY cargo_type_id ORDER BY line_no DESC) = 1),
    g AS (
        SELECT f.forecast_id, c.cargo_type_id,
               CASE WHEN f.temp_max_f IS NULL OR c.temp_max_f IS NULL THEN 'Unknown' WHEN f.temp_max_f > c.temp_max_f + 20 THEN 'Very High' WHEN f.temp_max_f > c.temp_max_f + 10 THEN 'High' WHEN f.temp_max_f > c.temp_max_f THEN 'Moderate' ELSE 'Low' END AS temp_risk,
               CASE WHEN f.humidity_avg_pct IS NULL OR c.humidity_max_pct IS NULL THEN 'Unknown' WHEN f.humidity_avg_pct > c.humidity_max_pct + 20 THEN 'Very High' WHEN f.humidity_avg_pct > c.humidity_max_pct + 10 THEN 'High' WHEN f.humidity_avg_pct > c.humidity_max_pct THEN 'Moderate' ELSE 'Low' END AS humidity_risk
        FROM daily_forecasts f CROSS JOIN cg c
    )
SELECT forecast_id, cargo_type_id, temp_risk, humidity_risk,
       ['Unknown', 'Low', 'Moderate', 'High', 'Very High'][greatest(CASE temp_risk WHEN 'Very High' THEN 4 WHEN 'High' THEN 3 WHEN 'Moderate' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END, CASE humidity_risk WHEN 'Very High' THEN 4 WHEN 'High' THEN 3 WHEN 'Moderate' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END) + 1] AS risk_level,
       CAST(greatest(CASE temp_risk WHEN 'Very High' THEN 4 WHEN 'High' THEN 3 WHEN 'Moderate' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END, CASE humidity_risk WHEN 'Very High' THEN 4 WHEN 'High' THEN 3 WHEN 'Moderate' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END) AS INTEGER) AS risk_score
FROM g
