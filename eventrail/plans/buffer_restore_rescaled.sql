-- Restored routed runs restarted with one more partition: saved lists re-split evenly, events re-routed.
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
), cfgp AS (SELECT * REPLACE (parallelism + 1 AS parallelism) FROM cfg WHERE job = 'routed' AND start_offset IS NOT NULL
), em AS (
  SELECT DISTINCT ON (run_id, seq, incarnation) * FROM emissions WHERE run_id IN (SELECT run_id FROM cfgp)
), ev AS (
  SELECT run_id, seq, arg_max_null(payload, incarnation) AS payload, arg_max(instance, incarnation) AS instance FROM em GROUP BY run_id, seq
), e AS (
  SELECT ev.run_id, s.stage, CASE WHEN s.stage IN (3, 4) THEN ((ev.seq // c.parallelism) % c.parallelism + c.parallelism) % c.parallelism ELSE (ev.seq % c.parallelism + c.parallelism) % c.parallelism END AS part, ev.seq, ev.payload, 1 AS is_event, 0 AS pos, c.caps[s.stage] AS cap
  FROM ev JOIN cfgp c USING (run_id), (SELECT unnest(range(1, 6)) AS stage) s
), sv0 AS (
  SELECT DISTINCT ON (sp.run_id, sp.stage, sp.slot, sp.pos) sp.*, c.parallelism AS p, c.caps[sp.stage] AS cap
  FROM savepoints sp JOIN cfgp c USING (run_id) WHERE sp.stage BETWEEN 1 AND 5
), sv1 AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, stage ORDER BY slot, pos) - 1 AS i,
         count(*) OVER (PARTITION BY run_id, stage) AS m FROM sv0
), sv AS (
  SELECT run_id, stage,
         CASE WHEN i < (m % p) * (m // p + 1) THEN i // (m // p + 1)
              ELSE (m % p) + (i - (m % p) * (m // p + 1)) // greatest(m // p, 1) END AS part,
         seq, payload, 0 AS is_event, pos, cap
  FROM sv1
), u AS (SELECT * FROM e UNION ALL SELECT * FROM sv),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, stage, part ORDER BY seq DESC, is_event DESC, pos DESC) AS rk,
         count(*) OVER (PARTITION BY run_id, stage, part) AS n
  FROM u WHERE cap > 0
), kept AS (
  SELECT run_id, CAST(stage AS INTEGER) AS stage, CAST(part AS INTEGER) AS part, seq, payload, CAST(CASE WHEN n <= cap AND rk = n THEN cap - n + 1 ELSE 1 END AS BIGINT) AS copies
  FROM r WHERE rk <= cap
)
SELECT k.run_id, c.parallelism, k.stage, k.part, k.seq, k.payload, k.copies FROM kept k JOIN cfgp c USING (run_id)
