SELECT seq, vin, ts, veh_odo,
       '{' || coalesce(array_to_string(list_transform(alarms, lambda name: '"' || name || '":1'), ','), '')
       || '}' AS alarms
FROM all_rows
