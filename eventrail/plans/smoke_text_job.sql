-- Ten unkeyed records per smoke run to its topic.
SELECT run_id, coalesce(topic, 'test') AS topic, CAST(NULL AS BLOB) AS key, encode(CAST(d AS VARCHAR)) AS value
FROM bench_runs, range(10) t(d) WHERE job = 'smoke'
