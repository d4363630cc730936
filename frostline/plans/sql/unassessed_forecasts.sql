-- Stored forecast days without any assessment.
SELECT forecast_id, location_id, forecast_date FROM daily_forecasts f
WHERE NOT EXISTS (
    SELECT 1 FROM risk_assessments r WHERE r.location_id = f.location_id AND r.forecast_date = f.forecast_date
)
