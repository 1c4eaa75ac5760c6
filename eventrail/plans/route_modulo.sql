-- Distinct routed emissions with partition seq mod P.
SELECT DISTINCT e.run_id, e.seq, e.incarnation, CAST(((e.seq % r.parallelism) + r.parallelism) % r.parallelism AS INTEGER) AS part
FROM emissions e JOIN bench_runs r USING (run_id) WHERE r.job = 'routed'
