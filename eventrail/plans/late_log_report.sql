-- Per run: logging lag and rows whose clock is below that of a row logged earlier.
WITH d AS (SELECT DISTINCT run_id, seq, incarnation, clock_ms, logged_at FROM emissions),
x AS (SELECT *, epoch_ms(logged_at) - clock_ms AS lag_ms,
             max(clock_ms) OVER (PARTITION BY run_id, incarnation ORDER BY epoch_us(logged_at)
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
      FROM d)
SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE lag_ms > 600000) AS late_rows, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (WHERE clock_ms < earlier) AS out_of_order
FROM x GROUP BY run_id
