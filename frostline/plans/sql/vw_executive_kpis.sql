-- Each forecast day of the daily view with its assessment counts; unassessed days show zeros.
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
