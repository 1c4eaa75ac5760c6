-- Per run and incarnation: numbers, replays, clocks and the gap to the previous incarnation.
WITH d AS (SELECT DISTINCT run_id, seq, incarnation, clock_ms FROM emissions),
l AS (SELECT d.*, min(incarnation) OVER (PARTITION BY run_id, seq) AS low FROM d),
p AS (SELECT run_id, incarnation, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS events,
             count(*) FILTER (WHERE low < incarnation) AS replayed,
             min(clock_ms) AS first_clock_ms, max(clock_ms) AS last_clock_ms
      FROM l GROUP BY ALL)
SELECT *, first_clock_ms - lag(last_clock_ms) OVER (PARTITION BY run_id ORDER BY incarnation) AS gap_ms,
       (first_clock_ms - lag(last_clock_ms) OVER (PARTITION BY run_id ORDER BY incarnation)) < 0 AS clock_back
FROM p
