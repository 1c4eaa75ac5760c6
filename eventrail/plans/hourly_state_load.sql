-- The buffers of every run rebuilt after each of its hourly loads, and compared with the load before.
WITH cfg0 AS (
  SELECT r.*, coalesce(r.statesize, 0) AS ss, date_trunc('hour', started_at) AS start_hour,
         list_transform(string_split(coalesce(stateratio, '20,20,20,20,20'), ','), lambda x: trim(x)) AS items
  FROM bench_runs r WHERE job IN ('routed', 'keyed')
), cfg AS (
  SELECT *, list_transform(items[1:5], lambda x: CAST(trunc(TRY_CAST(x AS DOUBLE) / 100.0 * ss) AS BIGINT) * 1024) AS caps
  FROM cfg0
  WHERE len(items) >= 5 AND ss >= 0
    AND list_bool_and(list_transform(items[1:5], lambda x: regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')))
    AND list_bool_and(list_transform(items[1:5], lambda x: trunc(TRY_CAST(x AS DOUBLE) / 100.0 * ss) >= 0))
), em AS (
  SELECT DISTINCT e.run_id, seq, incarnation, instance,
         greatest(date_trunc('hour', logged_at), start_hour) AS load_hour
  FROM emissions e JOIN cfg USING (run_id)
), loads AS (
  SELECT run_id, load_hour, row_number() OVER (PARTITION BY run_id ORDER BY load_hour) AS no
  FROM (SELECT run_id, load_hour FROM em UNION SELECT run_id, start_hour FROM cfg)
), ev AS (
  SELECT l.run_id, no, seq, arg_max(instance, incarnation) AS instance
  FROM loads l JOIN em ON em.run_id = l.run_id AND em.load_hour <= l.load_hour GROUP BY ALL
), u AS (
  SELECT ev.run_id, no, stage, seq, 1 AS is_event, 0 AS pos, caps[stage] AS cap,
         CASE WHEN job = 'keyed' THEN instance
              WHEN stage IN (3, 4) THEN ((seq // parallelism) % parallelism + parallelism) % parallelism
              ELSE (seq % parallelism + parallelism) % parallelism END AS slot
  FROM ev JOIN cfg USING (run_id), (SELECT unnest(range(1, 6)) AS stage)
  UNION ALL
  SELECT run_id, no, stage, seq, 0, pos, caps[stage], slot
  FROM (SELECT DISTINCT ON (run_id, stage, slot, pos) * FROM savepoints WHERE stage BETWEEN 1 AND 5)
  JOIN cfg USING (run_id) JOIN loads USING (run_id)
), kept AS (
  SELECT DISTINCT run_id, stage, no, slot, seq
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, no, stage, slot
                                     ORDER BY seq DESC, is_event DESC, pos DESC) AS rk FROM u WHERE cap > 0)
  WHERE rk <= cap
), came AS (
  SELECT run_id, stage, no, count(*) AS added
  FROM kept k ANTI JOIN (SELECT run_id, stage, no + 1 AS no, slot, seq FROM kept) b
  USING (run_id, stage, no, slot, seq) GROUP BY ALL
), went AS (
  SELECT run_id, stage, no, count(*) AS removed
  FROM (SELECT run_id, stage, no + 1 AS no, slot, seq FROM kept) b ANTI JOIN kept k
  USING (run_id, stage, no, slot, seq) GROUP BY ALL
)
SELECT load_hour, run_id, CAST(stage AS INTEGER) AS stage, coalesce(added, 0) AS added, coalesce(removed, 0) AS removed,
       (SELECT count(*) FROM kept k WHERE k.run_id = c.run_id AND k.stage = c.stage AND k.no = c.no) AS held
FROM (came FULL JOIN went USING (run_id, stage, no)) c JOIN loads USING (run_id, no)
