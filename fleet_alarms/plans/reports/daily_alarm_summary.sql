SELECT DATE '1970-01-01' + day::INT AS alarm_day, event_name, count(*) AS n_active,
       count(*) FILTER (start_ts // 86400000 = day) AS n_started, count(DISTINCT vin) AS n_vins,
       sum(least(end_ts, (day + 1) * 86400000) - greatest(start_ts, day * 86400000))::BIGINT AS alarm_ms
FROM (SELECT *, unnest(generate_series(start_ts // 86400000, end_ts // 86400000)) AS day FROM episodes)
GROUP BY day, event_name
