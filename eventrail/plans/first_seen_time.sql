-- Distinct emissions of routed and smoke runs with the first-seen time of their event.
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
)
SELECT em.run_id, em.seq, em.incarnation, coalesce(d.dump_ms, x.run_first_ms) AS first_ms,
       d.dump_ms IS NOT NULL AS from_dump
FROM em JOIN bench_runs r USING (run_id)
LEFT JOIN earliest x USING (scope, seq)
LEFT JOIN dump d USING (scope, seq)
WHERE r.job IN ('routed', 'smoke')
