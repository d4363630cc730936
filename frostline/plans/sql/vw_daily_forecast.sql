-- Each stored forecast day joined to the weather code lookup: current seed codes
-- (latest line per id) plus placeholders for codes of stored days the seed lacks.
WITH codes_now AS (
    SELECT weather_code_id, description, icon, severity_level, category, color_hex
    FROM weather_codes
    QUALIFY row_number() OVER (PARTITION BY weather_code_id ORDER BY line_no DESC) = 1
), placeholders AS (
    SELECT DISTINCT weather_code_id,
           'WMO code ' || weather_code_id || ' — description pending review' AS description,
           '🌡️' AS icon, CAST(2 AS SMALLINT) AS severity_level, 'Other' AS category, '#808080' AS color_hex
    FROM daily_forecasts
    WHERE weather_code_id IS NOT NULL
      AND weather_code_id NOT IN (SELECT weather_code_id FROM weather_codes)
), codes AS (
    SELECT * FROM codes_now UNION ALL SELECT * FROM placeholders
)
SELECT f.forecast_id, f.location_id, f.forecast_date,
       f.temp_max_f, f.temp_min_f, f.humidity_avg_pct, f.precipitation_prob_pct,
       c.description AS weather_description, c.icon AS weather_icon, c.category AS weather_category,
       c.severity_level AS weather_severity, c.color_hex
FROM daily_forecasts f
JOIN codes c USING (weather_code_id)
