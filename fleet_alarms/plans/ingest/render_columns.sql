WITH texts AS (
    SELECT seq, ts::VARCHAR AS ts_text, alm_common_temp_high::VARCHAR AS flag_text,
           CASE WHEN ts > 956678797000 AND ts < 10000000000000
               THEN strftime(epoch_ms(ts), '%Y-%m-%dT%H:%M:%S.%gZ') END AS time_text,
           CASE WHEN isnan(veh_odo) THEN 'NaN'
                WHEN isinf(veh_odo) THEN replace(veh_odo::VARCHAR, 'inf', 'Infinity')
                WHEN veh_odo = 0 OR abs(veh_odo) >= 0.001 AND abs(veh_odo) < 1e7 THEN veh_odo::VARCHAR
                ELSE regexp_replace(
                    list_filter(list_transform(range(1, 17), lambda places: printf('%.' || places || 'E', veh_odo)),
                                lambda text: text::DOUBLE = veh_odo)[1],
                    'E\+?(-?)0*', 'E\1') END AS odo_text,
           CASE WHEN abs(veh_odo) < 0.001 THEN '0.00'
                WHEN abs(veh_odo) < 1e15 THEN round(veh_odo::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR
           END AS odo_decimal_text
    FROM telemetry
)
SELECT *, '{' || concat_ws(',', '"ts_text":"' || ts_text || '"', '"flag_text":"' || flag_text || '"',
                           '"time_text":"' || time_text || '"', '"odo_text":"' || odo_text || '"',
                           '"odo_decimal_text":"' || odo_decimal_text || '"') || '}' AS doc
FROM texts
