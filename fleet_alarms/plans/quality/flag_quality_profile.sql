SELECT coalesce(model_name, 'unknown') AS model_name, event_name, count(*) FILTER (flag = 1) AS n_on,
       count(*) FILTER (flag = 0) AS n_off, count(*) FILTER (flag IS NULL) AS n_null,
       count(*) FILTER (flag NOT IN (0, 1)) AS n_other,
       count(DISTINCT vin) - count(DISTINCT vin) FILTER (flag IS NOT NULL) AS n_mute_vins
FROM flag_values LEFT JOIN vehicles USING (vin)
GROUP BY 1, 2
