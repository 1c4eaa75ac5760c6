-- Record bytes of each delivered event: seq, a comma and the latency as Java prints a double.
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
), cfg AS (
  SELECT r.*, coalesce(r.statesize, 0) AS ss,
         list_transform(string_split(coalesce(stateratio, '20,20,20,20,20'), ','), lambda x: trim(x)) AS items
  FROM bench_runs r
), runs AS (
  SELECT c.*, len(items) >= 5 AND ss >= 0
         AND list_bool_and(list_transform(items[1:5], lambda x: regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')))
         AND list_bool_and(list_transform(items[1:5], lambda x: trunc(TRY_CAST(x AS DOUBLE) / 100.0 * ss) >= 0)) AS valid,
         list_transform(items[1:5], lambda x: CAST(trunc(TRY_CAST(x AS DOUBLE) / 100.0 * ss) AS BIGINT) * 1024) AS caps
  FROM cfg c
), a AS (
  SELECT DISTINCT s.run_id, s.seq, s.incarnation, s.sink_ms,
         CASE WHEN r.ledger IS NOT NULL THEN 'ledger:' || r.ledger ELSE 'run:' || s.run_id END AS scope
  FROM sink_acks s JOIN bench_runs r USING (run_id)
  WHERE r.job IN ('routed', 'smoke')
), lat AS (
  SELECT a.run_id, a.seq, a.incarnation, a.sink_ms, r.job, r.valid, r.ss AS statesize, r.parallelism, r.caps,
         coalesce(r.topic, 'test') AS topic,
         coalesce(d.dump_ms, x.run_first_ms) AS first_ms,
         a.sink_ms - coalesce(d.dump_ms, x.run_first_ms) AS latency_ms
  FROM a LEFT JOIN earliest x USING (scope, seq) LEFT JOIN dump d USING (scope, seq) JOIN runs r USING (run_id)
), vals AS (
  SELECT * FROM lat WHERE sink_ms IS NOT NULL AND latency_ms IS NOT NULL
)
SELECT run_id, seq, incarnation, topic,
       encode(CAST(seq AS VARCHAR) || ',' ||
         CASE WHEN latency_ms = 0 THEN '0.0'
              WHEN abs(latency_ms) < 1000 THEN
                (CASE WHEN latency_ms < 0 THEN '-' ELSE '' END) ||
                substr(CAST(abs(latency_ms) AS VARCHAR), 1, 1) || '.' ||
                coalesce(nullif(rtrim(substr(CAST(abs(latency_ms) AS VARCHAR), 2), '0'), ''), '0') ||
                'E' || CAST(length(CAST(abs(latency_ms) AS VARCHAR)) - 7 AS VARCHAR)
              ELSE CAST(CAST(latency_ms AS DOUBLE) / 1000000 AS VARCHAR) END) AS value
FROM lat WHERE sink_ms IS NOT NULL
