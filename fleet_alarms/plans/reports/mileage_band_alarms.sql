SELECT band_km, event_name, count(*) AS n_episodes, count(DISTINCT vin) AS n_vins, n_band_rows,
       1000 * count(*) / n_band_rows AS per_1000_rows
FROM episodes
JOIN (
    SELECT seq AS open_seq, floor(veh_odo / 10000)::BIGINT * 10000 AS band_km,
           count(*) OVER (PARTITION BY band_km) AS n_band_rows
    FROM usable_rows
) USING (open_seq)
GROUP BY band_km, event_name, n_band_rows
