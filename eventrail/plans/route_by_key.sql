-- Per keyed run and key: distinct emissions, one partition, and the key's share of the run.
WITH d AS (SELECT DISTINCT e.run_id, e.seq, e.incarnation, e.instance AS key FROM emissions e JOIN bench_runs r USING (run_id) WHERE r.job = 'keyed'),
k AS (SELECT run_id, key, count(*) AS rows FROM d GROUP BY ALL)
SELECT run_id, key, rows, 1 AS partitions, CAST(rows AS DOUBLE) / sum(rows) OVER (PARTITION BY run_id) AS share FROM k
