-- Distinct emissions of known runs with valid numbers and instances.
SELECT DISTINCT e.* FROM emissions e JOIN bench_runs r USING (run_id)
WHERE e.seq >= 0 AND e.incarnation >= 0
  AND CASE WHEN r.job = 'keyed' THEN e.instance >= 0 AND e.instance < r.parallelism ELSE e.instance = 0 END
