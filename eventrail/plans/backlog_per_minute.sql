-- Delivered events by minute: emitted, delivered, and emitted by but delivered after the minute's end.
WITH ev AS (
  SELECT run_id, seq, clock_ms, sink_ms
  FROM (SELECT run_id, seq, arg_min(clock_ms, incarnation) AS clock_ms FROM emissions GROUP BY ALL)
  JOIN (SELECT run_id, seq, min(sink_ms) AS sink_ms FROM sink_acks WHERE sink_ms IS NOT NULL GROUP BY ALL)
  USING (run_id, seq) JOIN bench_runs USING (run_id) WHERE job = 'routed'
), minutes AS (
  SELECT run_id, clock_ms // 60000 AS m FROM ev UNION SELECT run_id, sink_ms // 60000 FROM ev
)
SELECT run_id, make_timestamptz(m * 60000000) AS minute, count_if(clock_ms // 60000 = m) AS emitted,
       count_if(sink_ms // 60000 = m) AS delivered,
       count_if(clock_ms < (m + 1) * 60000 AND sink_ms >= (m + 1) * 60000) AS in_flight
FROM minutes JOIN ev USING (run_id) GROUP BY run_id, m
