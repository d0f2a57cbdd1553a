WITH considered AS (
    SELECT battery_lot, vin IN (
        SELECT vin FROM episodes JOIN alarm_catalog USING (event_name)
        WHERE duration_ms >= 60000 AND subsystem = 'battery'
    ) AS affected
    FROM vehicles
    WHERE battery_lot IS NOT NULL AND vin IN (SELECT vin FROM valid_rows)
)
SELECT battery_lot, count(*) AS n_vehicles, count(*) FILTER (affected) AS n_affected,
       (n_affected - n_vehicles * p) / nullif(sqrt(n_vehicles * p * (1 - p)), 0) AS z_score
FROM (SELECT *, avg(affected::INT) OVER () AS p FROM considered)
GROUP BY battery_lot, p
