-- Per throttled run: busiest second of source clock and seconds over the configured rate.
WITH d AS (SELECT DISTINCT e.run_id, e.seq, e.incarnation, e.clock_ms, r.rps FROM emissions e JOIN bench_runs r USING (run_id) WHERE r.rps IS NOT NULL),
s AS (SELECT run_id, rps, floor(clock_ms / 1000) AS sec, count(*) AS n FROM d GROUP BY ALL)
SELECT run_id, rps, max(n) AS peak_per_second, count(*) FILTER (WHERE n > rps) AS seconds_over, max(n) > rps AS over
FROM s GROUP BY run_id, rps
