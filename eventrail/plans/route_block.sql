-- Distinct routed emissions with partition floor(seq / P) mod P.
SELECT DISTINCT e.run_id, e.seq, e.incarnation,
       CAST(((CAST(floor(e.seq / r.parallelism) AS BIGINT) % r.parallelism) + r.parallelism) % r.parallelism AS INTEGER) AS part
FROM emissions e JOIN bench_runs r USING (run_id) WHERE r.job = 'routed'
