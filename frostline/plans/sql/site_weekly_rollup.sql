-- Per site and Monday-start week: grades per level and the share elevated.
SELECT location_id, CAST(date_trunc('week', forecast_date) AS DATE) AS week_start,
       count(DISTINCT forecast_date) AS days, count(*) AS assessments,
       count(*) FILTER (WHERE risk_level = 'Very High') AS very_high_count,
       count(*) FILTER (WHERE risk_level = 'High') AS high_count,
       count(*) FILTER (WHERE risk_level = 'Moderate') AS moderate_count,
       count(*) FILTER (WHERE risk_level = 'Low') AS low_count,
       count(*) FILTER (WHERE risk_level = 'Unknown') AS unknown_count,
       CAST(count(*) FILTER (WHERE risk_level IN ('High', 'Very High')) AS DOUBLE) / count(*) AS elevated_share
FROM risk_assessments
GROUP BY ALL
