-- V1: requested sites without a response.
SELECT 'V1' AS check_id, 'forecast_responses' AS table_name, 'location_id' AS subject, 'critical' AS severity, CAST(count(*) AS BIGINT) AS violations FROM (SELECT DISTINCT location_id FROM locations WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM forecast_responses))
