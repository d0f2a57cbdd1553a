WITH RECURSIVE members AS (SELECT DISTINCT vin, incident_no, unnest(alarms) AS event_name FROM incident_rows),
subsets AS (
    SELECT vin, incident_no, [event_name] AS names FROM members
    UNION ALL
    SELECT vin, incident_no, list_append(names, event_name) FROM subsets JOIN members USING (vin, incident_no)
    WHERE event_name > names[-1]
),
total AS (SELECT count(DISTINCT (vin, incident_no)) AS n FROM members)
SELECT array_to_string(names, ',') AS alarms, len(names)::INT AS set_size, count(*) AS n_incidents,
       count(*) / (SELECT n FROM total) AS support
FROM subsets
GROUP BY names
HAVING count(*) >= 2 AND count(*) * 200 >= (SELECT n FROM total)
