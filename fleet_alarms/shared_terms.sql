-- The terms that the statements beside the jobs build on. DuckDB evaluates only those in use.
WITH
alarm_list AS (
    SELECT list_transform(
        ['temp_diff', 'temp_high', 'esd_high', 'esd_low', 'soc_low', 'sc_high', 'sc_low', 'soc_high', 'soc_hop',
         'esd_unmatch', 'sc_consistency', 'insulation', 'dcdc_temp', 'brk', 'dcdc_st', 'dmc_temp', 'hvil_st',
         'dm_temp', 'esd_charge_over'],
        lambda suffix: 'alm_common_' || suffix) AS names
),
alarm_names AS (SELECT unnest(names) AS event_name, generate_subscripts(names, 1) AS place FROM alarm_list),

-- Typed telemetry.
all_rows AS (
    SELECT t.*, list_filter(names, lambda name, i: flags[i] = 1) AS alarms
    FROM (SELECT seq, received_ts, vin, ts, veh_odo, list_value(*COLUMNS('^alm_common_')) AS flags FROM telemetry) t
    JOIN alarm_list ON true
),
valid_rows AS (SELECT * FROM all_rows WHERE vin IS NOT NULL AND ts > 956678797000 AND ts < 10000000000000),
punctual_rows AS (SELECT * FROM valid_rows WHERE abs(ts - received_ts) < 300000),
usable_rows AS (SELECT * FROM valid_rows WHERE veh_odo > 0 AND veh_odo < 1e7),
alarm_rows AS (SELECT * FROM valid_rows WHERE len(alarms) > 0),
flag_values AS (
    SELECT seq, vin, ts, unnest(names) AS event_name, unnest(flags) AS flag FROM valid_rows JOIN alarm_list ON true
),
hits AS (SELECT seq, received_ts, vin, ts, veh_odo, unnest(alarms) AS event_name FROM alarm_rows),

-- Episodes and runs in event order.
numbered_hits AS (
    SELECT *, count_if(step IS NULL OR step > 15000) OVER (PARTITION BY vin, event_name ORDER BY ts, seq) AS episode_no
    FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY vin, event_name ORDER BY ts, seq) AS step FROM hits)
),
episodes AS (
    SELECT vin, event_name, min(ts) AS start_ts, max(ts) AS end_ts, max(ts) - min(ts) AS duration_ms,
           first(seq ORDER BY ts, seq) AS open_seq, first(veh_odo ORDER BY ts, seq) AS start_mileage,
           count(*) AS n_hits,
           lead(min(ts)) OVER (PARTITION BY vin, event_name ORDER BY min(ts)) AS next_start_ts
    FROM numbered_hits GROUP BY vin, event_name, episode_no
),
stepped_alarm_rows AS (SELECT *, ts - lag(ts) OVER (PARTITION BY vin ORDER BY ts, seq) AS step FROM alarm_rows),
runs AS (
    SELECT vin, min(ts) AS run_start_ts, max(ts) AS run_end_ts
    FROM (
        SELECT *, count_if(step IS NULL OR step > 900000) OVER (PARTITION BY vin ORDER BY ts, seq) AS run_no
        FROM stepped_alarm_rows
    )
    GROUP BY vin, run_no
),
incident_rows AS (
    SELECT *, count_if(step IS NULL OR step > 15000) OVER (PARTITION BY vin ORDER BY ts, seq) AS incident_no
    FROM stepped_alarm_rows
),
ended_episodes AS (
    SELECT e.*, r.run_start_ts, c.seq AS trigger_seq, c.veh_odo AS trigger_mileage, c.alarms AS trigger_alarms,
           CASE WHEN c.seq IS NOT NULL THEN 0
                WHEN (SELECT max(ts) FROM hits) > run_end_ts + 900000 THEN 2 ELSE 1 END AS status,
           coalesce(c.ts, run_end_ts + 900000) AS trigger_ts
    FROM episodes e
    JOIN runs r ON r.vin = e.vin AND e.start_ts BETWEEN run_start_ts AND run_end_ts
    LEFT JOIN alarm_rows c ON c.vin = e.vin AND c.ts > e.end_ts + 15000 AND c.ts <= run_end_ts
    QUALIFY row_number() OVER (PARTITION BY e.vin, e.event_name, e.start_ts ORDER BY c.ts, c.seq) = 1
),
change_log AS (
    SELECT vin, event_name, start_ts, start_ts AS end_ts, 1 AS status, 1 AS event_type, start_mileage,
           0::BIGINT AS duration_ms, start_ts AS trigger_ts, open_seq AS trigger_seq
    FROM episodes
    UNION ALL
    SELECT vin, event_name, start_ts, end_ts, status, 1, start_mileage, duration_ms, trigger_ts, trigger_seq
    FROM ended_episodes WHERE status <> 1
),
waits AS (
    SELECT event_name, next_start_ts IS NOT NULL AS returned,
           coalesce(next_start_ts, (SELECT max(received_ts) FROM all_rows)) - end_ts AS wait_ms
    FROM episodes WHERE coalesce(next_start_ts, (SELECT max(received_ts) FROM all_rows)) > end_ts
),

-- Episodes in arrival order, each alarm on its own.
arrival_episodes AS (
    SELECT vin, event_name, min(seq) AS open_seq, first(ts ORDER BY seq) AS start_ts, last(ts ORDER BY seq) AS end_ts,
           end_ts - start_ts AS duration_ms, first(veh_odo ORDER BY seq) AS start_mileage, count(*) AS n_hits
    FROM (
        SELECT *, count_if(step IS NULL OR step > 15000) OVER (PARTITION BY vin, event_name ORDER BY seq) AS episode_no
        FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY vin, event_name ORDER BY seq) AS step FROM hits)
    )
    GROUP BY vin, event_name, episode_no
),

-- The live tracker: arrival order, closes by any alarm, and timeouts on the receiver's clock. A hit
-- is its episode's last if a record ends the episode before or with the alarm's next hit.
arrivals AS (
    SELECT *,
           coalesce(received_ts - lag(received_ts) OVER (PARTITION BY vin ORDER BY seq) > 900000, false)
           AS after_silence
    FROM alarm_rows
),
judged_hits AS (
    SELECT h.*, CASE WHEN NOT a.after_silence THEN a.seq END AS trigger_seq,
           CASE WHEN a.after_silence THEN 2 WHEN a.seq IS NOT NULL THEN 0
                WHEN h.next_seq IS NULL AND (SELECT max(received_ts) FROM all_rows) > l.received_ts + 900000
                    THEN 2 END AS status
    FROM (SELECT *, lead(seq) OVER (PARTITION BY vin, event_name ORDER BY seq) AS next_seq FROM hits) h
    JOIN (
        SELECT vin, max(seq) AS seq, arg_max(received_ts, seq) AS received_ts FROM arrivals GROUP BY vin
    ) l USING (vin)
    LEFT JOIN arrivals a ON a.vin = h.vin AND a.seq > h.seq AND a.seq <= coalesce(h.next_seq, l.seq)
                        AND (a.after_silence OR a.ts > h.ts + 15000)
    QUALIFY row_number() OVER (PARTITION BY h.seq, h.event_name ORDER BY a.seq) = 1
),
tracked_episodes AS (
    SELECT vin, event_name, min(seq) AS open_seq, first(ts ORDER BY seq) AS start_ts, last(ts ORDER BY seq) AS end_ts,
           first(veh_odo ORDER BY seq) AS start_mileage, max(status) AS status, max(trigger_seq) AS trigger_seq
    FROM (SELECT *, count(status) OVER (PARTITION BY vin, event_name ORDER BY seq DESC) AS episode_no FROM judged_hits)
    GROUP BY vin, event_name, episode_no
),
live_change_log AS (
    SELECT vin, event_name, start_ts, start_ts AS end_ts, 1 AS status, 1 AS event_type, start_mileage,
           0::BIGINT AS duration_ms, open_seq, open_seq AS trigger_seq
    FROM tracked_episodes
    UNION ALL
    SELECT vin, event_name, start_ts, end_ts, status, 1, start_mileage, end_ts - start_ts, open_seq, trigger_seq
    FROM tracked_episodes WHERE status IS NOT NULL
),

-- The raw feed. Single-quoted strings are rewritten, since DuckDB reads only standard JSON.
line_objects AS (
    SELECT seq, received_ts, raw_line,
           CASE WHEN json_valid(standard) AND regexp_matches(standard, '^\s*\{') THEN standard END AS object
    FROM (
        SELECT *, array_to_string(list_transform(
            regexp_extract_all(raw_line, $$"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"']+|.$$),
            lambda token: CASE WHEN token LIKE $$'%'$$
                THEN '"' || replace(replace(replace(token[2:-2], $$\"$$, '"'), '"', $$\"$$), $$\'$$, $$'$$) || '"'
                ELSE token END), '') AS standard
        FROM telemetry_lines
    )
),
decoded_lines AS (
    SELECT seq, received_ts, raw_line, object, object ->> 'vin' AS vin,
           try_cast(trunc(try_cast(object ->> 'ts' AS DECIMAL(38, 12))) AS BIGINT) AS ts,
           try_cast(object ->> 'veh_odo' AS DOUBLE) AS veh_odo,
           list_transform(
               list_transform(names, lambda name: json_extract_string(object, name)),
               lambda text: CASE text WHEN 'true' THEN 1 WHEN 'false' THEN 0
                                      ELSE try_cast(trunc(try_cast(text AS DOUBLE)) AS INT) END) AS flags
    FROM line_objects JOIN alarm_list ON true
),
line_telemetry AS (
    SELECT seq, received_ts, vin, ts, veh_odo,
           flags[1] AS alm_common_temp_diff, flags[2] AS alm_common_temp_high, flags[3] AS alm_common_esd_high,
           flags[4] AS alm_common_esd_low, flags[5] AS alm_common_soc_low, flags[6] AS alm_common_sc_high,
           flags[7] AS alm_common_sc_low, flags[8] AS alm_common_soc_high, flags[9] AS alm_common_soc_hop,
           flags[10] AS alm_common_esd_unmatch, flags[11] AS alm_common_sc_consistency,
           flags[12] AS alm_common_insulation,
           flags[13] AS alm_common_dcdc_temp, flags[14] AS alm_common_brk, flags[15] AS alm_common_dcdc_st,
           flags[16] AS alm_common_dmc_temp, flags[17] AS alm_common_hvil_st, flags[18] AS alm_common_dm_temp,
           flags[19] AS alm_common_esd_charge_over,
           CASE WHEN object IS NULL THEN raw_line END AS corrupt_record
    FROM decoded_lines
),

-- The diagnostic export.
timed_readings AS (
    SELECT *, CASE WHEN form IS NOT NULL AND sampled_at[12:13] < '24' THEN
        epoch_ms(try_strptime(
            sampled_at[1:10] || ' ' || coalesce(nullif(sampled_at[12:19], ''), '00:00:00'), '%Y-%m-%d %H:%M:%S'))
        + rpad(regexp_extract(sampled_at[20:], '^[. ](\d{1,3})', 1), 3, '0')::INT
        - CASE WHEN regexp_matches(sampled_at, '[+-]\d\d:\d\d$')
               THEN (sampled_at[-6] || '1')::INT * (sampled_at[-5:-4]::INT * 60 + sampled_at[-2:]::INT) * 60000
                   ELSE 0 END
        END AS ts
    FROM (
        SELECT *, CASE
            WHEN regexp_full_match(sampled_at, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?)?')
                THEN 'iso'
            WHEN regexp_full_match(sampled_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN 'seconds'
            WHEN regexp_full_match(sampled_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d \d{3}') THEN 'millis' END AS form
        FROM obd_readings
    )
),
typed_readings AS (
    SELECT *,
           CASE WHEN regexp_full_match(soc_pct, '[+-]?\d+') THEN try_cast(soc_pct AS INT) END AS soc,
           CASE WHEN regexp_full_match(energy_j, '[+-]?\d+') THEN try_cast(energy_j AS BIGINT) END AS energy,
           doubles[1] AS celsius,
           CASE WHEN abs(doubles[2]) < 1e20 THEN doubles[2]::VARCHAR::DECIMAL(38, 18) END AS km
    FROM (
        SELECT *, list_transform([pack_temp, odometer_km], lambda text: try_cast(coalesce(
            nullif(regexp_extract(text, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[dDfF]?\s*$', 1), ''),
            regexp_extract(text, '^\s*([+-]?(NaN|Infinity))\s*$', 1)) AS DOUBLE)) AS doubles
        FROM timed_readings
    )
),

-- The archive of a former tracker.
archived_updates AS (
    SELECT * FROM (
        SELECT bundle_seq, vin, generate_subscripts(updates, 1) AS place, unnest(updates, recursive := true)
        FROM (SELECT DISTINCT * FROM archived_bundles)
    )
    WHERE event_name IS NOT NULL AND start_ts IS NOT NULL AND status IN (0, 1, 2)
)
