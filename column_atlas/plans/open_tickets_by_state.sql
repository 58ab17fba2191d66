-- Tickets of each state, copies counted once, and those of them that are still listed as open.
SELECT registration_state,
       count(DISTINCT summons_number),
       count(DISTINCT summons_number) FILTER (summons_number IN (SELECT summons_number FROM open_violations))
FROM parking_tickets GROUP BY registration_state
