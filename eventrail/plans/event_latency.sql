-- Distinct acks of routed and smoke runs with first-seen time and latency.
WITH em AS (
  SELECT DISTINCT e.run_id, e.seq, e.incarnation, e.clock_ms, r.started_at,
         CASE WHEN r.ledger IS NOT NULL THEN 'ledger:' || r.ledger ELSE 'run:' || e.run_id END AS scope
  FROM emissions e JOIN bench_runs r USING (run_id)
), earliest AS (
  SELECT scope, seq, arg_min(clock_ms, (started_at, run_id, incarnation)) AS run_first_ms
  FROM em GROUP BY scope, seq
), dump AS (
  SELECT 'ledger:' || ledger AS scope, CAST(offset_key AS BIGINT) AS seq, CAST(first_value AS BIGINT) AS dump_ms
  FROM ledger_dump
  WHERE regexp_matches(offset_key, '^(0|[1-9][0-9]{0,18})$') AND regexp_matches(first_value, '^[0-9]{1,19}$')
), a AS (
  SELECT DISTINCT s.run_id, s.seq, s.incarnation, s.sink_ms,
         CASE WHEN r.ledger IS NOT NULL THEN 'ledger:' || r.ledger ELSE 'run:' || s.run_id END AS scope
  FROM sink_acks s JOIN bench_runs r USING (run_id)
  WHERE r.job IN ('routed', 'smoke')
)
SELECT a.run_id, a.seq, a.incarnation, coalesce(d.dump_ms, x.run_first_ms) AS first_ms,
       a.sink_ms - coalesce(d.dump_ms, x.run_first_ms) AS latency_ms,
       CAST(a.sink_ms - coalesce(d.dump_ms, x.run_first_ms) AS DOUBLE) / 1000000 AS latency
FROM a LEFT JOIN earliest x USING (scope, seq) LEFT JOIN dump d USING (scope, seq)
