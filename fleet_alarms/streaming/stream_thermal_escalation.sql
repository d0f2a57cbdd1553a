SELECT f.seq, f.vin, f.ts, count(*) AS n_heat_rows, min(h.ts) AS first_heat_ts, max(h.ts) AS last_heat_ts
FROM punctual_rows f JOIN punctual_rows h ON h.vin = f.vin AND f.ts - h.ts BETWEEN 1 AND 60000
WHERE list_contains(f.alarms, 'alm_common_insulation') AND list_contains(h.alarms, 'alm_common_temp_high')
GROUP BY f.seq, f.vin, f.ts
