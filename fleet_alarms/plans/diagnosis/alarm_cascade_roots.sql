WITH RECURSIVE parents AS (
    SELECT e.vin, e.event_name, e.start_ts, p.event_name AS parent_alarm, p.start_ts AS parent_ts
    FROM episodes e LEFT JOIN episodes p ON p.vin = e.vin AND p.start_ts < e.start_ts AND p.end_ts + 15000 >= e.start_ts
    QUALIFY row_number() OVER (PARTITION BY e.vin, e.event_name, e.start_ts ORDER BY p.start_ts DESC, p.event_name) = 1
),
descended AS (
    SELECT vin, event_name, start_ts, parent_alarm, event_name AS root_alarm, start_ts AS root_start_ts,
           0::BIGINT AS depth
    FROM parents WHERE parent_alarm IS NULL
    UNION ALL
    SELECT c.vin, c.event_name, c.start_ts, c.parent_alarm, root_alarm, root_start_ts, depth + 1
    FROM descended d JOIN parents c ON c.vin = d.vin AND c.parent_alarm = d.event_name AND c.parent_ts = d.start_ts
)
SELECT * FROM descended
