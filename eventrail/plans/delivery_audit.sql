-- Per run with a sink: emitted versus acked numbers, repeated ack rows and redeliveries.
WITH s AS (SELECT DISTINCT run_id, seq FROM emissions),
ak AS (SELECT run_id, seq, incarnation, count(*) AS copies FROM sink_acks GROUP BY ALL),
aseq AS (SELECT run_id, seq, count(*) AS incs FROM ak GROUP BY ALL),
m AS (SELECT run_id, count(*) AS missing FROM s WHERE NOT EXISTS (SELECT 1 FROM aseq WHERE aseq.run_id = s.run_id AND aseq.seq = s.seq) GROUP BY ALL)
SELECT r.run_id,
       coalesce((SELECT count(*) FROM s WHERE s.run_id = r.run_id), 0) AS emitted,
       coalesce((SELECT count(*) FROM aseq WHERE aseq.run_id = r.run_id), 0) AS acked,
       coalesce(m.missing, 0) AS missing,
       coalesce((SELECT count(*) FROM ak WHERE ak.run_id = r.run_id), 0) AS ack_rows,
       coalesce((SELECT sum(copies) - count(*) FROM ak WHERE ak.run_id = r.run_id), 0) AS repeated_rows,
       coalesce((SELECT count(*) FROM aseq WHERE aseq.run_id = r.run_id AND incs >= 2), 0) AS redelivered
FROM bench_runs r LEFT JOIN m USING (run_id)
WHERE r.job IN ('routed', 'smoke')
