-- Per ledger name: runs sharing it, canonical and malformed dump rows, and new entries.
WITH em AS (
  SELECT DISTINCT e.run_id, e.seq, e.incarnation, e.clock_ms, r.started_at, r.job, r.ledger,
         CASE WHEN r.ledger IS NOT NULL THEN 'ledger:' || r.ledger ELSE 'run:' || e.run_id END AS scope
  FROM emissions e JOIN bench_runs r USING (run_id)
), earliest AS (
  SELECT scope, seq, arg_min(clock_ms, (started_at, run_id, incarnation)) AS run_first_ms,
         arg_min(run_id, (started_at, run_id, incarnation)) AS origin
  FROM em GROUP BY scope, seq
), dump AS (
  SELECT ledger, 'ledger:' || ledger AS scope, CAST(offset_key AS BIGINT) AS seq, CAST(first_value AS BIGINT) AS dump_ms
  FROM ledger_dump
  WHERE regexp_matches(offset_key, '^(0|[1-9][0-9]{0,18})$') AND regexp_matches(first_value, '^[0-9]{1,19}$')
), stamped AS (
  SELECT em.*, coalesce(d.dump_ms, x.run_first_ms) AS first_ms, d.dump_ms IS NOT NULL AS from_dump,
         CASE WHEN d.dump_ms IS NULL THEN x.origin END AS origin_run_id
  FROM em LEFT JOIN earliest x USING (scope, seq) LEFT JOIN dump d USING (scope, seq)
)
, names AS (SELECT ledger FROM bench_runs WHERE ledger IS NOT NULL UNION SELECT ledger FROM ledger_dump)
SELECT n.ledger,
  (SELECT count(*) FROM bench_runs r WHERE r.ledger = n.ledger) AS runs,
  (SELECT count(*) FROM dump d WHERE d.ledger = n.ledger) AS dump_entries,
  (SELECT count(*) FROM ledger_dump l WHERE l.ledger = n.ledger) - (SELECT count(*) FROM dump d WHERE d.ledger = n.ledger) AS malformed,
  (SELECT count(DISTINCT seq) FROM em WHERE em.ledger = n.ledger
     AND NOT EXISTS (SELECT 1 FROM dump d WHERE d.ledger = n.ledger AND d.seq = em.seq)) AS new_entries
FROM names n
