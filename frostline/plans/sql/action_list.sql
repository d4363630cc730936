-- Today's Moderate-or-worse rows, numbered by score then risk_id.
WITH v AS (
WITH codes_now AS (
    SELECT weather_code_id, description, icon, category
    FROM weather_codes
    QUALIFY row_number() OVER (PARTITION BY weather_code_id ORDER BY line_no DESC) = 1
), placeholders AS (
    SELECT DISTINCT weather_code_id,
           'WMO code ' || weather_code_id || ' — description pending review' AS description,
           '🌡️' AS icon, 'Other' AS category
    FROM daily_forecasts
    WHERE weather_code_id IS NOT NULL
      AND weather_code_id NOT IN (SELECT weather_code_id FROM weather_codes)
), codes AS (
    SELECT * FROM codes_now UNION ALL SELECT * FROM placeholders
), wh AS (
    SELECT * FROM warehouses
    QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY line_no DESC) = 1
), cg AS (
    SELECT * FROM cargo_types
    QUALIFY row_number() OVER (PARTITION BY cargo_type_id ORDER BY line_no DESC) = 1
)
SELECT r.risk_id, r.location_id, r.forecast_date,
       w.warehouse_name, w.street_address, c.cargo_name, c.regulatory_body,
       c.temp_max_f AS cargo_temp_threshold, c.humidity_max_pct AS cargo_humidity_threshold,
       f.temp_max_f AS actual_temp, f.humidity_avg_pct AS actual_humidity,
       f.precipitation_prob_pct AS actual_precip_prob,
       r.temp_risk, r.humidity_risk, r.precip_risk, r.risk_level, r.recommended_action,
       k.description AS weather_description, k.icon AS weather_icon, k.category AS weather_category
FROM risk_assessments r
JOIN wh w ON w.warehouse_id = r.warehouse_id
JOIN cg c ON c.cargo_type_id = r.cargo_type_id
JOIN daily_forecasts f ON f.forecast_id = r.forecast_id
JOIN codes k ON k.weather_code_id = f.weather_code_id

)

SELECT risk_id,
       row_number() OVER (ORDER BY CASE risk_level WHEN 'Very High' THEN 4 WHEN 'High' THEN 3 WHEN 'Moderate' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END DESC, risk_id) AS position,
       warehouse_name, cargo_name, risk_level, temp_risk, humidity_risk, precip_risk, recommended_action
FROM v
WHERE forecast_date = (SELECT max(forecast_date) FROM v)
  AND CASE risk_level WHEN 'Very High' THEN 4 WHEN 'High' THEN 3 WHEN 'Moderate' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END >= 2
