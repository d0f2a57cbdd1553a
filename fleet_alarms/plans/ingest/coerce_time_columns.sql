SELECT reading_id, CASE WHEN sampled_at IS NOT NULL THEN epoch_ms(coalesce(ts, 0)) END AS sampled_time,
       CASE WHEN sampled_at IS NULL THEN 'missing' WHEN ts IS NULL THEN 'default' ELSE form END AS time_form
FROM timed_readings
