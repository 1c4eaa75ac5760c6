-- One row per (run, seq): the highest-incarnation emission, with replay counts.
WITH d AS (SELECT DISTINCT ON (run_id, seq, incarnation) * FROM emissions)
SELECT run_id, seq, arg_max(incarnation, incarnation) AS incarnation, arg_max(instance, incarnation) AS instance,
       arg_max_null(payload, incarnation) AS payload, arg_max(clock_ms, incarnation) AS clock_ms,
       arg_min(clock_ms, incarnation) AS first_clock_ms, count(*) AS emissions
FROM d GROUP BY run_id, seq
