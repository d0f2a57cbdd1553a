SELECT seq, vin, ts, veh_odo, array_to_string(r.alarms, ',') AS alarms, len(r.alarms)::INT AS n_alarms FROM alarm_rows r
