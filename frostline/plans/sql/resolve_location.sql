-- Lowest current site id matching each (city, state) of the responses exactly.
WITH sites AS (
    SELECT * FROM locations QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY line_no DESC) = 1
)
SELECT p.city, p.state, min(s.location_id) AS location_id, count(s.location_id) AS matches
FROM (SELECT DISTINCT city, state FROM forecast_responses) p
LEFT JOIN sites s ON s.city = p.city AND s.state = p.state
GROUP BY p.city, p.state
