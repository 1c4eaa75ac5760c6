-- Per region setting of valid routed runs: restarts and what they cost.
WITH cfg AS (
  SELECT r.*, coalesce(r.statesize, 0) AS ss,
         list_transform(string_split(coalesce(stateratio, '20,20,20,20,20'), ','), lambda x: trim(x)) AS items
  FROM bench_runs r
), runs AS (
  SELECT c.*, len(items) >= 5 AND ss >= 0
         AND list_bool_and(list_transform(items[1:5], lambda x: regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')))
         AND list_bool_and(list_transform(items[1:5], lambda x: trunc(TRY_CAST(x AS DOUBLE) / 100.0 * ss) >= 0)) AS valid,
         list_transform(items[1:5], lambda x: CAST(trunc(TRY_CAST(x AS DOUBLE) / 100.0 * ss) AS BIGINT) * 1024) AS caps
  FROM cfg c
), rr AS (
WITH em AS (SELECT DISTINCT run_id, incarnation, seq FROM emissions JOIN bench_runs USING (run_id) WHERE job = 'routed'
), ak AS (SELECT DISTINCT run_id, incarnation, seq, sink_ms FROM sink_acks
), restarts AS (
  SELECT DISTINCT run_id, incarnation FROM em
  WHERE incarnation > (SELECT min(x.incarnation) FROM em x WHERE x.run_id = em.run_id)
), t AS (
  SELECT run_id, incarnation,
         (SELECT min(sink_ms) FROM ak WHERE ak.run_id = r.run_id AND ak.incarnation = r.incarnation) AS up_ms,
         (SELECT max(sink_ms) FROM ak WHERE ak.run_id = r.run_id AND ak.incarnation < r.incarnation) AS last_ms,
         (SELECT max(seq) FROM em WHERE em.run_id = r.run_id AND em.incarnation < r.incarnation) AS top
  FROM restarts r
)
SELECT run_id, incarnation, up_ms - last_ms AS down_ms,
       (SELECT min(sink_ms) FROM ak WHERE ak.run_id = t.run_id AND ak.incarnation = t.incarnation
        AND ak.seq > t.top) - up_ms AS catch_up_ms,
       (SELECT count(DISTINCT ak.seq) FROM ak JOIN ak b ON b.run_id = ak.run_id AND b.seq = ak.seq
        AND b.incarnation < ak.incarnation WHERE ak.run_id = t.run_id AND ak.incarnation = t.incarnation) AS redelivered
FROM t
), live AS (
  SELECT run_id, sg FROM runs WHERE valid AND job = 'routed' AND run_id IN (SELECT run_id FROM emissions)
), replays AS (
  SELECT run_id, count(*) AS replayed
  FROM (SELECT DISTINCT run_id, seq, incarnation FROM emissions) e
  WHERE incarnation > (SELECT min(x.incarnation) FROM emissions x WHERE x.run_id = e.run_id AND x.seq = e.seq)
  GROUP BY run_id
), costs AS (
  SELECT sg, count(*) AS restarts, quantile_disc(down_ms, 0.5) AS p50_down_ms, max(down_ms) AS max_down_ms,
         quantile_disc(catch_up_ms, 0.5) AS p50_catch_up_ms
  FROM rr JOIN live USING (run_id) GROUP BY sg
)
SELECT sg, count(*) AS runs, coalesce(any_value(restarts), 0) AS restarts,
       CAST(coalesce(sum(replayed), 0) AS BIGINT) AS replayed, any_value(p50_down_ms) AS p50_down_ms,
       any_value(max_down_ms) AS max_down_ms, any_value(p50_catch_up_ms) AS p50_catch_up_ms
FROM live LEFT JOIN replays USING (run_id) LEFT JOIN costs USING (sg) GROUP BY sg
