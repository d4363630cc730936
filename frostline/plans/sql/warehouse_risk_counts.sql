-- Warehouse summary level counts at today (every date when there are no rows).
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

), s AS (
WITH wh AS (
    SELECT * FROM warehouses
    QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY line_no DESC) = 1
), scored AS (
    SELECT r.forecast_date, w.warehouse_name, r.cargo_type_id, r.risk_level,
           CASE r.risk_level WHEN 'Very High' THEN 4 WHEN 'High' THEN 3 WHEN 'Moderate' THEN 2
                             WHEN 'Low' THEN 1 ELSE 0 END AS score
    FROM risk_assessments r JOIN wh w ON w.warehouse_id = r.warehouse_id
)
SELECT forecast_date, warehouse_name,
       count(DISTINCT cargo_type_id) AS cargo_types_stored,
       count(*) FILTER (WHERE risk_level = 'Very High') AS very_high_count,
       count(*) FILTER (WHERE risk_level = 'High') AS high_count,
       count(*) FILTER (WHERE risk_level = 'Moderate') AS moderate_count,
       count(*) FILTER (WHERE risk_level = 'Low') AS low_count,
       CAST(max(score) AS INTEGER) AS max_risk_score,
       max(risk_level) AS worst_risk_level,
       (['Unknown', 'Low', 'Moderate', 'High', 'Very High'])[max(score) + 1] AS worst_risk_by_severity
FROM scored
GROUP BY forecast_date, warehouse_name

), anchor AS (SELECT max(forecast_date) AS d FROM v)
, pick AS (SELECT * FROM s WHERE (SELECT d FROM anchor) IS NULL OR forecast_date = (SELECT d FROM anchor))
SELECT forecast_date, warehouse_name, 'Very High' AS risk_level, very_high_count AS assessments FROM pick
UNION ALL SELECT forecast_date, warehouse_name, 'High', high_count FROM pick
UNION ALL SELECT forecast_date, warehouse_name, 'Moderate', moderate_count FROM pick
UNION ALL SELECT forecast_date, warehouse_name, 'Low', low_count FROM pick
