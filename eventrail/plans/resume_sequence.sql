-- Per run: one past its highest emitted number, else its restored position or 0.
SELECT r.run_id, coalesce(max(e.seq) + 1, any_value(r.start_offset), 0) AS next_seq
FROM bench_runs r LEFT JOIN emissions e USING (run_id) GROUP BY r.run_id
