-- One unkeyed record per distinct smoke emission with the payload as value.
SELECT DISTINCT e.run_id, e.seq, e.incarnation, coalesce(r.topic, 'test') AS topic, CAST(NULL AS BLOB) AS key,
       encode(e.payload) AS value
FROM emissions e JOIN bench_runs r USING (run_id) WHERE r.job = 'smoke'
