SELECT reading_id, vin,
       CASE WHEN r.sampled_at IS NOT NULL THEN epoch_ms(coalesce(ts, 0)) END AS sampled_at,
       CASE WHEN r.odometer_km IS NOT NULL THEN coalesce(km, 0) END AS odometer_km,
       CASE WHEN r.pack_temp IS NOT NULL THEN coalesce(celsius, 0) END AS pack_temp,
       CASE WHEN r.soc_pct IS NOT NULL THEN coalesce(soc, 0) END AS soc_pct,
       CASE WHEN r.energy_j IS NOT NULL THEN coalesce(energy, 0) END AS energy_j,
       (r.soc_pct IS NOT NULL AND soc IS NULL)::INT + (r.energy_j IS NOT NULL AND energy IS NULL)::INT
       + (r.pack_temp IS NOT NULL AND celsius IS NULL)::INT + (r.odometer_km IS NOT NULL AND km IS NULL)::INT
       + (r.sampled_at IS NOT NULL AND ts IS NULL)::INT AS n_defaulted
FROM typed_readings r
