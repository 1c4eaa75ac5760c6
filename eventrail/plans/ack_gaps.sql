-- Maximal ranges of consecutive emitted, never-acked numbers per run with a sink.
WITH d AS (
  SELECT DISTINCT e.run_id, e.seq FROM emissions e JOIN bench_runs r USING (run_id)
  WHERE r.job IN ('routed', 'smoke')
    AND NOT EXISTS (SELECT 1 FROM sink_acks a WHERE a.run_id = e.run_id AND a.seq = e.seq)
), g AS (SELECT run_id, seq, seq - row_number() OVER (PARTITION BY run_id ORDER BY seq) AS grp FROM d)
SELECT run_id, min(seq) AS gap_start, max(seq) AS gap_end, max(seq) - min(seq) + 1 AS length
FROM g GROUP BY run_id, grp
