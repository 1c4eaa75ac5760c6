-- Distinct emissions of routed runs with the 1,024-NUL payload.
SELECT DISTINCT e.run_id, e.seq, e.incarnation, repeat(chr(0), 1024) AS payload
FROM emissions e JOIN bench_runs r USING (run_id) WHERE r.job = 'routed'
