SELECT visit_id, vin, visit_ts, subsystem, count(*) FILTER (visit_ts - start_ts BETWEEN 1 AND 604800000) AS n_before,
       count(*) FILTER (start_ts - visit_ts BETWEEN 0 AND 604799999) AS n_after,
       min(start_ts) FILTER (start_ts >= visit_ts) AS first_return_ts
FROM (
    SELECT min(visit_id) AS visit_id, vin, visit_ts, subsystem FROM repair_visits
    WHERE vin IS NOT NULL AND visit_ts IS NOT NULL AND subsystem IS NOT NULL
    GROUP BY vin, visit_ts, subsystem
)
LEFT JOIN (SELECT vin, subsystem, start_ts FROM episodes JOIN alarm_catalog USING (event_name)) USING (vin, subsystem)
GROUP BY visit_id, vin, visit_ts, subsystem
