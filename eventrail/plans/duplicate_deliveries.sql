-- Numbers acked under two or more incarnations, with first and last sink times.
WITH a AS (SELECT DISTINCT s.* FROM sink_acks s JOIN bench_runs r USING (run_id) WHERE r.job IN ('routed', 'smoke'))
SELECT run_id, seq, count(*) AS deliveries, min(sink_ms) AS first_sink_ms, max(sink_ms) AS last_sink_ms,
       max(sink_ms) - min(sink_ms) AS spread_ms
FROM a GROUP BY run_id, seq HAVING count(DISTINCT incarnation) >= 2
