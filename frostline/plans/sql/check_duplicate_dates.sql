-- V3: dates repeated within a response.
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
    )
SELECT 'V3' AS check_id, 'forecast_responses' AS table_name, 'forecast_date' AS subject, 'critical' AS severity, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS c FROM typed GROUP BY seq, forecast_date)
