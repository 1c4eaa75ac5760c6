-- Numbers of a shared ledger that its runs first emitted more than 300,000 ms apart.
WITH own AS (
  SELECT r.ledger, e.seq, e.run_id, epoch_us(r.started_at) // 1000 AS start_ms,
         arg_min(e.clock_ms, e.incarnation) AS ms
  FROM emissions e JOIN bench_runs r USING (run_id)
  WHERE r.ledger IS NOT NULL GROUP BY ALL
)
SELECT ledger, seq, count(*) AS runs, min(ms) AS min_ms, max(ms) AS max_ms,
       arg_min(run_id, (ms, run_id)) AS min_run_id, arg_min(run_id, (-ms, run_id)) AS max_run_id,
       max(ms) - min(ms) AS spread_ms, max(ms - start_ms) - min(ms - start_ms) AS clock_spread_ms
FROM own GROUP BY ledger, seq HAVING count(*) >= 2 AND max(ms) - min(ms) > 300000
