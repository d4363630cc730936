-- V6: missing and extra columns of the landed table.
WITH cols AS (SELECT column_name FROM (DESCRIBE forecast_responses)), expected(column_name) AS (VALUES ('seq'), ('location_id'), ('timezone'), ('start_s'), ('end_s'), ('interval_s'), ('weather_code'), ('temperature_2m_max'), ('temperature_2m_min'), ('precipitation_probability_mean'), ('relative_humidity_2m_mean'))
SELECT 'V6' AS check_id, 'forecast_responses' AS table_name, 'missing' AS subject, 'critical' AS severity, CAST(count(*) AS BIGINT) AS violations FROM expected WHERE column_name NOT IN (SELECT column_name FROM cols)
UNION ALL
SELECT 'V6' AS check_id, 'forecast_responses' AS table_name, 'extra' AS subject, 'warning' AS severity, CAST(count(*) AS BIGINT) AS violations FROM cols WHERE column_name NOT IN ('seq', 'location_id', 'timezone', 'start_s', 'end_s', 'interval_s', 'weather_code', 'temperature_2m_max', 'temperature_2m_min', 'precipitation_probability_mean', 'relative_humidity_2m_mean')
