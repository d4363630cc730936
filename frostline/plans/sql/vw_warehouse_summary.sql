-- Per date and warehouse name: distinct cargo types, level counts, top score,
-- the greatest label in text order and the label of the top score.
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
