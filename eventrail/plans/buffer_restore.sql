-- Final buffers of restored valid runs: savepoint entries continued with the run's events.
WITH cfg0 AS (
  SELECT r.*, coalesce(r.statesize, 0) AS ss,
         list_transform(string_split(coalesce(stateratio, '20,20,20,20,20'), ','), lambda x: trim(x)) AS items
  FROM bench_runs r
), cfg AS (
  SELECT *, list_transform(items[1:5], lambda x: CAST(trunc(TRY_CAST(x AS DOUBLE) / 100.0 * ss) AS BIGINT) * 1024) AS caps
  FROM cfg0
  WHERE len(items) >= 5 AND ss >= 0
    AND list_bool_and(list_transform(items[1:5], lambda x: regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')))
    AND list_bool_and(list_transform(items[1:5], lambda x: trunc(TRY_CAST(x AS DOUBLE) / 100.0 * ss) >= 0))
), em AS (
  SELECT DISTINCT ON (run_id, seq, incarnation) * FROM emissions WHERE run_id IN (SELECT run_id FROM cfg WHERE job IN ('routed', 'keyed') AND start_offset IS NOT NULL)
), ev AS (
  SELECT run_id, seq, arg_max_null(payload, incarnation) AS payload, arg_max(instance, incarnation) AS instance FROM em GROUP BY run_id, seq
), e AS (
  SELECT ev.run_id, s.stage, CASE WHEN c.job = 'keyed' THEN ev.instance WHEN s.stage IN (3, 4) THEN ((ev.seq // c.parallelism) % c.parallelism + c.parallelism) % c.parallelism ELSE (ev.seq % c.parallelism + c.parallelism) % c.parallelism END AS part, ev.seq, ev.payload, 1 AS is_event, 0 AS pos, c.caps[s.stage] AS cap, c.job
  FROM ev JOIN cfg c USING (run_id), (SELECT unnest(range(1, 6)) AS stage) s
), sv AS (
  SELECT DISTINCT ON (sp.run_id, sp.stage, sp.slot, sp.pos) sp.run_id, sp.stage, sp.slot AS part, sp.seq, sp.payload,
         0 AS is_event, sp.pos, c.caps[sp.stage] AS cap, c.job
  FROM savepoints sp JOIN cfg c USING (run_id) WHERE c.job IN ('routed', 'keyed') AND c.start_offset IS NOT NULL AND sp.stage BETWEEN 1 AND 5
), u AS (SELECT * FROM e UNION ALL SELECT * FROM sv),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, stage, part ORDER BY seq DESC, is_event DESC, pos DESC) AS rk,
         count(*) OVER (PARTITION BY run_id, stage, part) AS n
  FROM u WHERE cap > 0
), kept AS (
  SELECT run_id, CAST(stage AS INTEGER) AS stage, CAST(part AS INTEGER) AS part, seq, payload, CAST(CASE WHEN job = 'routed' AND n <= cap AND rk = n THEN cap - n + 1 ELSE 1 END AS BIGINT) AS copies
  FROM r WHERE rk <= cap
)
SELECT run_id, stage, part AS slot, seq, payload, copies FROM kept
