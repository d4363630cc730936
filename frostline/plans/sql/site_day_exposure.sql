-- Per site and day: grades per level, warehouses graded and the worst level.
SELECT location_id, forecast_date, count(*) AS assessments,
       count(*) FILTER (WHERE risk_level = 'Very High') AS very_high_count,
       count(*) FILTER (WHERE risk_level = 'High') AS high_count,
       count(*) FILTER (WHERE risk_level = 'Moderate') AS moderate_count,
       count(*) FILTER (WHERE risk_level = 'Low') AS low_count,
       count(*) FILTER (WHERE risk_level = 'Unknown') AS unknown_count,
       count(DISTINCT warehouse_id) AS warehouses,
       CAST(max(CASE risk_level WHEN 'Very High' THEN 4 WHEN 'High' THEN 3 WHEN 'Moderate' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END) AS INTEGER) AS max_risk_score,
       ['Unknown', 'Low', 'Moderate', 'High', 'Very High'][max(CASE risk_level WHEN 'Very High' THEN 4 WHEN 'High' THEN 3 WHEN 'Moderate' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END) + 1] AS worst_risk_level
FROM risk_assessments GROUP BY location_id, forecast_date
