-- Rows per stage partition under the modulo and block routes, zero rows included.
WITH d AS (SELECT DISTINCT e.run_id, e.seq, e.incarnation, r.parallelism AS p FROM emissions e JOIN bench_runs r USING (run_id) WHERE r.job = 'routed'),
grid AS (SELECT DISTINCT run_id, p, unnest(range(1, 6)) AS stage FROM d),
cells AS (SELECT run_id, stage, unnest(range(0, p)) AS part FROM grid),
hits AS (SELECT run_id, s.stage,
                CASE WHEN s.stage IN (3, 4) THEN ((seq - (seq % p + p) % p) // p % p + p) % p ELSE (seq % p + p) % p END AS part
         FROM d, (SELECT unnest(range(1, 6)) AS stage) s)
SELECT c.run_id, CAST(c.stage AS INTEGER) AS stage, CAST(c.part AS INTEGER) AS part,
       (SELECT count(*) FROM hits h WHERE h.run_id = c.run_id AND h.stage = c.stage AND h.part = c.part) AS rows
FROM cells c
