-- Ten digit strings per smoke run.
SELECT run_id, CAST(d AS VARCHAR) AS value FROM bench_runs, range(10) t(d) WHERE job = 'smoke'
