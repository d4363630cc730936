-- One daily load: halted on any critical finding of either gate, else the appended counts.
WITH
    resp AS (SELECT * FROM forecast_responses QUALIFY row_number() OVER (PARTITION BY seq) = 1),
    axis AS (
        SELECT *, CAST((end_s - start_s + interval_s - 1) // interval_s AS INTEGER) AS n
        FROM resp WHERE interval_s > 0
    ),
    accepted AS (
        SELECT * FROM axis
        WHERE len(weather_code) = n AND len(temperature_2m_max) = n AND len(temperature_2m_min) = n
          AND len(precipitation_probability_mean) = n AND len(relative_humidity_2m_mean) = n
    ),
    stepped AS (SELECT *, unnest(range(n)) AS k FROM accepted),
    expanded AS (
        SELECT seq, CAST(k AS INTEGER) AS step, location_id,
               timezone(timezone, to_timestamp(start_s + k * interval_s)) AS local_time,
               weather_code[k + 1] AS weather_code, temperature_2m_max[k + 1] AS temp_max,
               temperature_2m_min[k + 1] AS temp_min, precipitation_probability_mean[k + 1] AS precip_prob,
               relative_humidity_2m_mean[k + 1] AS humidity
        FROM stepped
    ),
    typed AS (
        SELECT seq, step, location_id, CAST(local_time AS DATE) AS forecast_date,
               CASE WHEN isnan(weather_code) THEN NULL ELSE TRY_CAST(trunc(weather_code) AS BIGINT) END AS weather_code_id,
               CASE WHEN isnan(temp_max) THEN NULL ELSE TRY_CAST(round_even(temp_max, 2) AS DECIMAL(5,2)) END AS temp_max_f,
               CASE WHEN isnan(temp_min) THEN NULL ELSE TRY_CAST(round_even(temp_min, 2) AS DECIMAL(5,2)) END AS temp_min_f,
               CASE WHEN isnan(humidity) THEN NULL ELSE TRY_CAST(round_even(humidity, 2) AS DECIMAL(5,2)) END AS humidity_avg_pct,
               CASE WHEN isnan(precip_prob) THEN NULL ELSE TRY_CAST(round_even(precip_prob, 2) AS DECIMAL(5,2)) END AS precipitation_prob_pct
        FROM expanded
    ),
    batch AS (
        SELECT * FROM typed
        QUALIFY row_number() OVER (PARTITION BY location_id, forecast_date ORDER BY seq, step) = 1
    ),
    cols AS (SELECT column_name FROM (DESCRIBE forecast_responses)),
    expected(column_name) AS (VALUES ('seq'), ('location_id'), ('timezone'), ('start_s'), ('end_s'), ('interval_s'), ('weather_code'), ('temperature_2m_max'), ('temperature_2m_min'), ('precipitation_probability_mean'), ('relative_humidity_2m_mean')),
    gates AS (
SELECT 'V6' AS check_id, 'forecast_responses' AS table_name, 'missing' AS subject, 'critical' AS severity, CAST(count(*) AS BIGINT) AS violations FROM expected WHERE column_name NOT IN (SELECT column_name FROM cols)
UNION ALL
SELECT 'V6' AS check_id, 'forecast_responses' AS table_name, 'extra' AS subject, 'warning' AS severity, CAST(count(*) AS BIGINT) AS violations FROM cols WHERE column_name NOT IN ('seq', 'location_id', 'timezone', 'start_s', 'end_s', 'interval_s', 'weather_code', 'temperature_2m_max', 'temperature_2m_min', 'precipitation_probability_mean', 'relative_humidity_2m_mean')
UNION ALL
SELECT 'V1' AS check_id, 'forecast_responses' AS table_name, 'location_id' AS subject, 'critical' AS severity, CAST(count(*) AS BIGINT) AS violations FROM (SELECT DISTINCT location_id FROM locations WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM forecast_responses))
UNION ALL
SELECT 'V2' AS check_id, 'forecast_responses' AS table_name, 'forecast_date' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE forecast_date IS NULL) AS BIGINT) AS violations FROM typed UNION ALL SELECT 'V2' AS check_id, 'forecast_responses' AS table_name, 'weather_code_id' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE weather_code_id IS NULL) AS BIGINT) AS violations FROM typed UNION ALL SELECT 'V2' AS check_id, 'forecast_responses' AS table_name, 'temp_max_f' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE temp_max_f IS NULL) AS BIGINT) AS violations FROM typed UNION ALL SELECT 'V2' AS check_id, 'forecast_responses' AS table_name, 'temp_min_f' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE temp_min_f IS NULL) AS BIGINT) AS violations FROM typed UNION ALL SELECT 'V2' AS check_id, 'forecast_responses' AS table_name, 'humidity_avg_pct' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE humidity_avg_pct IS NULL) AS BIGINT) AS violations FROM typed UNION ALL SELECT 'V2' AS check_id, 'forecast_responses' AS table_name, 'precipitation_prob_pct' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE precipitation_prob_pct IS NULL) AS BIGINT) AS violations FROM typed
UNION ALL
SELECT 'V3' AS check_id, 'forecast_responses' AS table_name, 'forecast_date' AS subject, 'critical' AS severity, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS c FROM typed GROUP BY seq, forecast_date)
UNION ALL
SELECT 'V4' AS check_id, 'forecast_responses' AS table_name, 'temperature' AS subject, 'warning' AS severity, CAST(count(*) FILTER (WHERE (coalesce(temp_max_f < -30 OR temp_max_f > 130, false) OR coalesce(temp_min_f < -30 OR temp_min_f > 130, false))) AS BIGINT) AS violations FROM typed
UNION ALL
SELECT 'V5' AS check_id, 'forecast_responses' AS table_name, 'humidity' AS subject, 'warning' AS severity, CAST(count(*) FILTER (WHERE coalesce(humidity_avg_pct < 0 OR humidity_avg_pct > 100, false)) AS BIGINT) AS violations FROM typed
UNION ALL
SELECT 'V7' AS check_id, 'forecast_responses' AS table_name, 'days' AS subject, 'warning' AS severity, CAST(count(*) FILTER (WHERE d <> 7) AS BIGINT) AS violations FROM (SELECT count(DISTINCT forecast_date) AS d FROM typed GROUP BY seq)
UNION ALL
SELECT 'V8' AS check_id, 'warehouses' AS table_name, 'warehouse_id' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE warehouse_id IS NULL) AS BIGINT) AS violations FROM warehouses
UNION ALL
SELECT 'V8' AS check_id, 'warehouses' AS table_name, 'warehouse_name' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE warehouse_name IS NULL) AS BIGINT) AS violations FROM warehouses
UNION ALL
SELECT 'V8' AS check_id, 'cargo_types' AS table_name, 'cargo_type_id' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE cargo_type_id IS NULL) AS BIGINT) AS violations FROM cargo_types
UNION ALL
SELECT 'V8' AS check_id, 'cargo_types' AS table_name, 'cargo_name' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE cargo_name IS NULL) AS BIGINT) AS violations FROM cargo_types
UNION ALL
SELECT 'V8' AS check_id, 'cargo_types' AS table_name, 'temp_max_f' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE temp_max_f IS NULL) AS BIGINT) AS violations FROM cargo_types
UNION ALL
SELECT 'V8' AS check_id, 'cargo_types' AS table_name, 'humidity_max_pct' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE humidity_max_pct IS NULL) AS BIGINT) AS violations FROM cargo_types
UNION ALL
SELECT 'V8' AS check_id, 'warehouse_cargo' AS table_name, 'warehouse_id' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE warehouse_id IS NULL) AS BIGINT) AS violations FROM warehouse_cargo
UNION ALL
SELECT 'V8' AS check_id, 'warehouse_cargo' AS table_name, 'cargo_type_id' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE cargo_type_id IS NULL) AS BIGINT) AS violations FROM warehouse_cargo
UNION ALL
SELECT 'V8' AS check_id, 'forecast_batch' AS table_name, 'forecast_date' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE forecast_date IS NULL) AS BIGINT) AS violations FROM batch
UNION ALL
SELECT 'V8' AS check_id, 'forecast_batch' AS table_name, 'weather_code_id' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE weather_code_id IS NULL) AS BIGINT) AS violations FROM batch
UNION ALL
SELECT 'V8' AS check_id, 'forecast_batch' AS table_name, 'temp_max_f' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE temp_max_f IS NULL) AS BIGINT) AS violations FROM batch
UNION ALL
SELECT 'V8' AS check_id, 'forecast_batch' AS table_name, 'humidity_avg_pct' AS subject, 'critical' AS severity, CAST(count(*) FILTER (WHERE humidity_avg_pct IS NULL) AS BIGINT) AS violations FROM batch
UNION ALL
SELECT 'V9' AS check_id, 'warehouses' AS table_name, 'warehouse_id' AS subject, 'critical' AS severity, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS c FROM warehouses GROUP BY warehouse_id)
UNION ALL
SELECT 'V9' AS check_id, 'cargo_types' AS table_name, 'cargo_type_id' AS subject, 'critical' AS severity, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS c FROM cargo_types GROUP BY cargo_type_id)
UNION ALL
SELECT 'V9' AS check_id, 'forecast_batch' AS table_name, 'location_id, forecast_date' AS subject, 'critical' AS severity, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS c FROM batch GROUP BY location_id, forecast_date)
UNION ALL
SELECT 'V10' AS check_id, 'warehouse_cargo' AS table_name, 'warehouse_id' AS subject, 'critical' AS severity, CAST(count(*) AS BIGINT) AS violations FROM (SELECT DISTINCT warehouse_id FROM warehouse_cargo WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses))
UNION ALL
SELECT 'V10' AS check_id, 'warehouse_cargo' AS table_name, 'cargo_type_id' AS subject, 'critical' AS severity, CAST(count(*) AS BIGINT) AS violations FROM (SELECT DISTINCT cargo_type_id FROM warehouse_cargo WHERE cargo_type_id IS NOT NULL AND cargo_type_id NOT IN (SELECT cargo_type_id FROM cargo_types))
UNION ALL
SELECT 'V11' AS check_id, 'forecast_batch' AS table_name, 'temperature' AS subject, 'warning' AS severity, CAST(count(*) FILTER (WHERE (coalesce(temp_max_f < -30 OR temp_max_f > 130, false) OR coalesce(temp_min_f < -30 OR temp_min_f > 130, false))) AS BIGINT) AS violations FROM batch
UNION ALL
SELECT 'V12' AS check_id, 'warehouses' AS table_name, 'rows' AS subject, 'warning' AS severity, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM warehouses
UNION ALL
SELECT 'V12' AS check_id, 'cargo_types' AS table_name, 'rows' AS subject, 'warning' AS severity, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM cargo_types
UNION ALL
SELECT 'V12' AS check_id, 'warehouse_cargo' AS table_name, 'rows' AS subject, 'warning' AS severity, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM warehouse_cargo
    ),
    findings AS (
        SELECT count(*) FILTER (WHERE severity = 'critical' AND violations > 0) AS critical,
               count(*) FILTER (WHERE severity = 'warning' AND violations > 0) AS warnings
        FROM gates
    ),
    cur_locations AS (SELECT * FROM locations QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY line_no DESC) = 1),
    cur_codes AS (SELECT * FROM weather_codes QUALIFY row_number() OVER (PARTITION BY weather_code_id ORDER BY line_no DESC) = 1),
    cur_cargo AS (SELECT * FROM cargo_types QUALIFY row_number() OVER (PARTITION BY cargo_type_id ORDER BY line_no DESC) = 1),
    cur_wh AS (SELECT * FROM warehouses QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY line_no DESC) = 1),
    cur_bridge AS (SELECT DISTINCT warehouse_id, cargo_type_id FROM warehouse_cargo WHERE warehouse_id IS NOT NULL AND cargo_type_id IS NOT NULL),
    pairs AS (
        SELECT b.warehouse_id, b.cargo_type_id, w.location_id
        FROM cur_bridge b JOIN cur_wh w USING (warehouse_id)
        WHERE b.cargo_type_id IN (SELECT cargo_type_id FROM cur_cargo)
    ),
    new_days AS (
        SELECT location_id, forecast_date FROM batch
        EXCEPT SELECT location_id, forecast_date FROM daily_forecasts
    ),
    all_days AS (SELECT location_id, forecast_date FROM daily_forecasts UNION ALL SELECT * FROM new_days),
    pending AS (
        SELECT * FROM all_days d
        WHERE NOT EXISTS (SELECT 1 FROM risk_assessments r
                          WHERE r.location_id = d.location_id AND r.forecast_date = d.forecast_date)
    ),
    graded AS (SELECT count(*) AS n FROM pending p JOIN pairs USING (location_id))
SELECT CASE WHEN f.critical > 0 THEN 'halted' ELSE 'loaded' END AS run_status,
       f.critical AS critical_findings, f.warnings AS warnings,
       CASE WHEN f.critical > 0 THEN 0 ELSE (SELECT count(*) FROM new_days) END AS new_forecasts,
       CASE WHEN f.critical > 0 THEN 0 ELSE (SELECT n FROM graded) END AS new_assessments
FROM findings f
