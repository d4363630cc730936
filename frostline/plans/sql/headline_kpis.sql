-- Per site: today's weather, worst level, share elevated and count (no filters).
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

), k AS (
WITH codes_now AS (
    SELECT weather_code_id, description, icon
    FROM weather_codes
    QUALIFY row_number() OVER (PARTITION BY weather_code_id ORDER BY line_no DESC) = 1
), placeholders AS (
    SELECT DISTINCT weather_code_id,
           'WMO code ' || weather_code_id || ' — description pending review' AS description, '🌡️' AS icon
    FROM daily_forecasts
    WHERE weather_code_id IS NOT NULL
      AND weather_code_id NOT IN (SELECT weather_code_id FROM weather_codes)
), codes AS (
    SELECT * FROM codes_now UNION ALL SELECT * FROM placeholders
)
SELECT f.location_id, f.forecast_date, f.temp_max_f, f.temp_min_f, f.humidity_avg_pct, f.precipitation_prob_pct,
       c.description AS weather_description, c.icon AS weather_icon,
       count(DISTINCT r.risk_id) AS total_assessments,
       count(r.risk_id) FILTER (WHERE r.risk_level = 'Very High') AS very_high_count,
       count(r.risk_id) FILTER (WHERE r.risk_level = 'High') AS high_count,
       count(r.risk_id) FILTER (WHERE r.risk_level = 'Moderate') AS moderate_count,
       count(r.risk_id) FILTER (WHERE r.risk_level = 'Low') AS low_count,
       CAST(coalesce(max(CASE r.risk_level WHEN 'Very High' THEN 4 WHEN 'High' THEN 3 WHEN 'Moderate' THEN 2
                                           WHEN 'Low' THEN 1 ELSE 0 END), 0) AS INTEGER) AS max_risk_score
FROM daily_forecasts f
JOIN codes c USING (weather_code_id)
LEFT JOIN risk_assessments r ON r.forecast_id = f.forecast_id
GROUP BY ALL

), anchor AS (SELECT max(forecast_date) AS d FROM k)
, today AS (
    SELECT location_id,
           max(CASE risk_level WHEN 'Very High' THEN 4 WHEN 'High' THEN 3 WHEN 'Moderate' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END) AS worst,
           count(*) FILTER (WHERE risk_level IN ('High', 'Very High')) AS elevated,
           count(*) AS n
    FROM v WHERE forecast_date = (SELECT d FROM anchor) GROUP BY location_id
), totals AS (SELECT location_id, count(*) AS total FROM v GROUP BY location_id)
SELECT s.location_id, (SELECT d FROM anchor) AS today,
       CAST(round_even(w.temp_max_f, 1) AS DECIMAL(5,1)) AS temp_max_f,
       CAST(round_even(w.humidity_avg_pct, 0) AS DECIMAL(5,0)) AS humidity_pct,
       CAST(round_even(w.precipitation_prob_pct, 0) AS DECIMAL(5,0)) AS precip_pct,
       w.weather_icon, w.weather_description,
       coalesce(['Unknown', 'Low', 'Moderate', 'High', 'Very High'][t.worst + 1], 'N/A') AS worst_risk_level,
       CAST(coalesce(round_even(100.0 * t.elevated / t.n, 0), 0) AS INTEGER) AS elevated_pct,
       coalesce(tt.total, 0) AS total_assessments
FROM (SELECT DISTINCT location_id FROM k) s
LEFT JOIN k w ON w.location_id = s.location_id AND w.forecast_date = (SELECT d FROM anchor)
LEFT JOIN today t ON t.location_id = s.location_id
LEFT JOIN totals tt ON tt.location_id = s.location_id
