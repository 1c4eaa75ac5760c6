-- Per restart of a routed run: time without deliveries, time to the first new event, redelivered numbers.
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
