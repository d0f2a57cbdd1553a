WITH telemetry AS (SELECT * FROM line_telemetry)
SELECT * FROM ($shared_terms SELECT * FROM change_log)
