-- Deliveries built from events: every event once, every tenth again a minute later, fixed sink clock.
WITH e AS (SELECT event_id AS seq, epoch_us(ts) // 1000 AS ms FROM events),
first AS (SELECT seq, min(ms) AS first_ms FROM e GROUP BY seq),
deliveries AS (
  SELECT seq, 1 AS attempt, ms AS emitted_ms FROM e
  UNION ALL
  SELECT seq, 2 AS attempt, ms + 60000 AS emitted_ms FROM e WHERE seq % 10 = 0
)
SELECT d.seq, d.attempt, CAST(((d.seq % 4) + 4) % 4 AS INTEGER) AS part,
       d.emitted_ms + ((d.seq * 37) % 2000 + 2000) % 2000 - f.first_ms AS latency_ms
FROM deliveries d JOIN first f USING (seq)
