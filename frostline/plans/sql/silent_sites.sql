-- Requested sites without any response.
SELECT DISTINCT location_id FROM locations
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM forecast_responses)
