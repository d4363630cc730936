-- Each stored day's precipitation probability banded (inclusive bounds).
SELECT forecast_id, precipitation_prob_pct, CASE WHEN precipitation_prob_pct IS NULL THEN 'Unknown' WHEN precipitation_prob_pct >= 80 THEN 'Very High' WHEN precipitation_prob_pct >= 60 THEN 'High' WHEN precipitation_prob_pct >= 40 THEN 'Moderate' ELSE 'Low' END AS precip_risk
FROM daily_forecasts
