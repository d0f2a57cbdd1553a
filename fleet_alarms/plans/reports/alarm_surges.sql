WITH reporting AS (SELECT epoch_ms(ts)::DATE AS day, count(DISTINCT vin) AS n FROM valid_rows GROUP BY day),
affected AS (SELECT epoch_ms(ts)::DATE AS day, event_name, count(DISTINCT vin) AS n FROM hits GROUP BY day, event_name)
SELECT day AS alarm_day, event_name, n_vins, n_reporting, base_vins / base_reporting AS baseline_share,
       coalesce(n_vins >= 5 AND n_vins * base_reporting > 2 * base_vins * n_reporting, false) AS is_surge
FROM (
    SELECT a.day, a.event_name, a.n AS n_vins, r.n AS n_reporting,
           (SELECT coalesce(sum(n), 0) FROM affected b
            WHERE b.event_name = a.event_name AND a.day - b.day BETWEEN 1 AND 7) AS base_vins,
           (SELECT sum(n) FROM reporting b WHERE a.day - b.day BETWEEN 1 AND 7) AS base_reporting
    FROM affected a JOIN reporting r ON r.day = a.day
)
