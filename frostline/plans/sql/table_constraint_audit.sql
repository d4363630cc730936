-- Key, not-null, reference and length rules of the stored tables (seed tables as current rows).
WITH
    t_locations AS (SELECT * FROM locations QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY line_no DESC) = 1),
    t_weather_codes AS (SELECT * FROM weather_codes QUALIFY row_number() OVER (PARTITION BY weather_code_id ORDER BY line_no DESC) = 1),
    t_cargo_types AS (SELECT * FROM cargo_types QUALIFY row_number() OVER (PARTITION BY cargo_type_id ORDER BY line_no DESC) = 1),
    t_warehouses AS (SELECT * FROM warehouses QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY line_no DESC) = 1),
    t_warehouse_cargo AS (SELECT * FROM warehouse_cargo),
    t_daily_forecasts AS (SELECT * FROM daily_forecasts),
    t_risk_assessments AS (SELECT * FROM risk_assessments)
SELECT 'V14' AS check_id, 'locations' AS table_name, 'pk:location_id' AS subject, 'critical' AS severity, CAST(coalesce(sum(CASE WHEN nul THEN c ELSE c - 1 END), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS c, bool_or(location_id IS NULL) AS nul FROM t_locations GROUP BY location_id)
UNION ALL
SELECT 'V14' AS check_id, 'weather_codes' AS table_name, 'pk:weather_code_id' AS subject, 'critical' AS severity, CAST(coalesce(sum(CASE WHEN nul THEN c ELSE c - 1 END), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS c, bool_or(weather_code_id IS NULL) AS nul FROM t_weather_codes GROUP BY weather_code_id)
UNION ALL
SELECT 'V14' AS check_id, 'cargo_types' AS table_name, 'pk:cargo_type_id' AS subject, 'critical' AS severity, CAST(coalesce(sum(CASE WHEN nul THEN c ELSE c - 1 END), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS c, bool_or(cargo_type_id IS NULL) AS nul FROM t_cargo_types GROUP BY cargo_type_id)
UNION ALL
SELECT 'V14' AS check_id, 'warehouses' AS table_name, 'pk:warehouse_id' AS subject, 'critical' AS severity, CAST(coalesce(sum(CASE WHEN nul THEN c ELSE c - 1 END), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS c, bool_or(warehouse_id IS NULL) AS nul FROM t_warehouses GROUP BY warehouse_id)
UNION ALL
SELECT 'V14' AS check_id, 'warehouse_cargo' AS table_name, 'pk:warehouse_id, cargo_type_id' AS subject, 'critical' AS severity, CAST(coalesce(sum(CASE WHEN nul THEN c ELSE c - 1 END), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS c, bool_or(warehouse_id IS NULL OR cargo_type_id IS NULL) AS nul FROM t_warehouse_cargo GROUP BY warehouse_id, cargo_type_id)
UNION ALL
SELECT 'V14' AS check_id, 'daily_forecasts' AS table_name, 'pk:forecast_id' AS subject, 'critical' AS severity, CAST(coalesce(sum(CASE WHEN nul THEN c ELSE c - 1 END), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS c, bool_or(forecast_id IS NULL) AS nul FROM t_daily_forecasts GROUP BY forecast_id)
UNION ALL
SELECT 'V14' AS check_id, 'risk_assessments' AS table_name, 'pk:risk_id' AS subject, 'critical' AS severity, CAST(coalesce(sum(CASE WHEN nul THEN c ELSE c - 1 END), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS c, bool_or(risk_id IS NULL) AS nul FROM t_risk_assessments GROUP BY risk_id)
UNION ALL
SELECT 'V14' AS check_id, 'daily_forecasts' AS table_name, 'unique:location_id, forecast_date' AS subject, 'critical' AS severity, CAST(coalesce(sum(CASE WHEN nul THEN c ELSE c - 1 END), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS c, bool_or(location_id IS NULL OR forecast_date IS NULL) AS nul FROM t_daily_forecasts GROUP BY location_id, forecast_date)
UNION ALL
SELECT 'V14' AS check_id, 'weather_codes' AS table_name, 'not_null:description' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) AS violations FROM t_weather_codes
UNION ALL
SELECT 'V14' AS check_id, 'warehouses' AS table_name, 'fk:location_id' AS subject, 'critical' AS severity, CAST(count(*) AS BIGINT) AS violations FROM t_warehouses WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM t_locations WHERE location_id IS NOT NULL)
UNION ALL
SELECT 'V14' AS check_id, 'daily_forecasts' AS table_name, 'fk:location_id' AS subject, 'critical' AS severity, CAST(count(*) AS BIGINT) AS violations FROM t_daily_forecasts WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM t_locations WHERE location_id IS NOT NULL)
UNION ALL
SELECT 'V14' AS check_id, 'daily_forecasts' AS table_name, 'fk:weather_code_id' AS subject, 'critical' AS severity, CAST(count(*) AS BIGINT) AS violations FROM t_daily_forecasts WHERE weather_code_id IS NOT NULL AND weather_code_id NOT IN (SELECT weather_code_id FROM t_weather_codes WHERE weather_code_id IS NOT NULL)
UNION ALL
SELECT 'V14' AS check_id, 'warehouse_cargo' AS table_name, 'fk:warehouse_id' AS subject, 'critical' AS severity, CAST(count(*) AS BIGINT) AS violations FROM t_warehouse_cargo WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM t_warehouses WHERE warehouse_id IS NOT NULL)
UNION ALL
SELECT 'V14' AS check_id, 'warehouse_cargo' AS table_name, 'fk:cargo_type_id' AS subject, 'critical' AS severity, CAST(count(*) AS BIGINT) AS violations FROM t_warehouse_cargo WHERE cargo_type_id IS NOT NULL AND cargo_type_id NOT IN (SELECT cargo_type_id FROM t_cargo_types WHERE cargo_type_id IS NOT NULL)
UNION ALL
SELECT 'V14' AS check_id, 'risk_assessments' AS table_name, 'fk:warehouse_id' AS subject, 'critical' AS severity, CAST(count(*) AS BIGINT) AS violations FROM t_risk_assessments WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM t_warehouses WHERE warehouse_id IS NOT NULL)
UNION ALL
SELECT 'V14' AS check_id, 'risk_assessments' AS table_name, 'fk:cargo_type_id' AS subject, 'critical' AS severity, CAST(count(*) AS BIGINT) AS violations FROM t_risk_assessments WHERE cargo_type_id IS NOT NULL AND cargo_type_id NOT IN (SELECT cargo_type_id FROM t_cargo_types WHERE cargo_type_id IS NOT NULL)
UNION ALL
SELECT 'V14' AS check_id, 'risk_assessments' AS table_name, 'fk:forecast_id' AS subject, 'critical' AS severity, CAST(count(*) AS BIGINT) AS violations FROM t_risk_assessments WHERE forecast_id IS NOT NULL AND forecast_id NOT IN (SELECT forecast_id FROM t_daily_forecasts WHERE forecast_id IS NOT NULL)
UNION ALL
SELECT 'V14' AS check_id, 'locations' AS table_name, 'length:city' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE length(city) > 100) AS BIGINT) AS violations FROM t_locations
UNION ALL
SELECT 'V14' AS check_id, 'locations' AS table_name, 'length:timezone' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE length(timezone) > 100) AS BIGINT) AS violations FROM t_locations
UNION ALL
SELECT 'V14' AS check_id, 'locations' AS table_name, 'length:state' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE length(state) > 50) AS BIGINT) AS violations FROM t_locations
UNION ALL
SELECT 'V14' AS check_id, 'weather_codes' AS table_name, 'length:description' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE length(description) > 255) AS BIGINT) AS violations FROM t_weather_codes
UNION ALL
SELECT 'V14' AS check_id, 'weather_codes' AS table_name, 'length:category' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE length(category) > 50) AS BIGINT) AS violations FROM t_weather_codes
UNION ALL
SELECT 'V14' AS check_id, 'weather_codes' AS table_name, 'length:icon' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE length(icon) > 10) AS BIGINT) AS violations FROM t_weather_codes
UNION ALL
SELECT 'V14' AS check_id, 'weather_codes' AS table_name, 'length:color_hex' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE length(color_hex) > 7) AS BIGINT) AS violations FROM t_weather_codes
UNION ALL
SELECT 'V14' AS check_id, 'cargo_types' AS table_name, 'length:cargo_name' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE length(cargo_name) > 255) AS BIGINT) AS violations FROM t_cargo_types
UNION ALL
SELECT 'V14' AS check_id, 'cargo_types' AS table_name, 'length:regulatory_body' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE length(regulatory_body) > 100) AS BIGINT) AS violations FROM t_cargo_types
UNION ALL
SELECT 'V14' AS check_id, 'warehouses' AS table_name, 'length:warehouse_name' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE length(warehouse_name) > 255) AS BIGINT) AS violations FROM t_warehouses
UNION ALL
SELECT 'V14' AS check_id, 'warehouses' AS table_name, 'length:street_address' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE length(street_address) > 255) AS BIGINT) AS violations FROM t_warehouses
UNION ALL
SELECT 'V14' AS check_id, 'risk_assessments' AS table_name, 'length:temp_risk' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE length(temp_risk) > 20) AS BIGINT) AS violations FROM t_risk_assessments
UNION ALL
SELECT 'V14' AS check_id, 'risk_assessments' AS table_name, 'length:humidity_risk' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE length(humidity_risk) > 20) AS BIGINT) AS violations FROM t_risk_assessments
UNION ALL
SELECT 'V14' AS check_id, 'risk_assessments' AS table_name, 'length:precip_risk' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE length(precip_risk) > 20) AS BIGINT) AS violations FROM t_risk_assessments
UNION ALL
SELECT 'V14' AS check_id, 'risk_assessments' AS table_name, 'length:risk_level' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE length(risk_level) > 20) AS BIGINT) AS violations FROM t_risk_assessments
