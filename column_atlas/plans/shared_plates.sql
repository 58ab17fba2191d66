-- Plates present in both violation tables with their row counts on each side.
WITH t AS (SELECT plate_id AS plate, CAST(count(*) AS BIGINT) AS ticket_rows FROM parking_tickets GROUP BY 1),
o AS (SELECT plate, CAST(count(*) AS BIGINT) AS open_rows FROM open_violations GROUP BY 1)
SELECT t.plate, t.ticket_rows, o.open_rows FROM t JOIN o ON t.plate IS NOT DISTINCT FROM o.plate
