-- Emitted events of consumed runs with first-seen, sink and read times and how far each got.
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
), mine AS (
  SELECT DISTINCT run_id, seq, scope FROM em JOIN bench_runs USING (run_id)
  WHERE job IN ('routed', 'smoke') AND run_id IN (SELECT run_id FROM consumer_log)
), acked AS (SELECT run_id, seq, min(sink_ms) AS sink_ms FROM sink_acks GROUP BY ALL
), read AS (SELECT run_id, seq, min(read_ms) AS read_ms FROM consumer_log GROUP BY ALL)
SELECT m.run_id, m.seq, coalesce(d.dump_ms, x.run_first_ms) AS first_ms, a.sink_ms, r.read_ms,
       r.read_ms - coalesce(d.dump_ms, x.run_first_ms) AS total_ms,
       CASE WHEN r.seq IS NOT NULL THEN 'read' WHEN a.seq IS NOT NULL THEN 'acked' ELSE 'lost' END AS status
FROM mine m LEFT JOIN earliest x USING (scope, seq) LEFT JOIN dump d USING (scope, seq)
LEFT JOIN acked a USING (run_id, seq) LEFT JOIN read r USING (run_id, seq)
