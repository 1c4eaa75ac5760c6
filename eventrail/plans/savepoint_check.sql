-- Per saved buffer: distinct entries, repeats, position holes, entries past the restore point, capacity.
WITH cfg0 AS (
  SELECT r.*, coalesce(r.statesize, 0) AS ss,
         list_transform(string_split(coalesce(stateratio, '20,20,20,20,20'), ','), lambda x: trim(x)) AS items
  FROM bench_runs r
), cfg AS (
  SELECT *, len(items) >= 5 AND ss >= 0
         AND list_bool_and(list_transform(items[1:5], lambda x: regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')))
         AND list_bool_and(list_transform(items[1:5], lambda x: trunc(TRY_CAST(x AS DOUBLE) / 100.0 * ss) >= 0)) AS valid,
         list_transform(items[1:5], lambda x: CAST(trunc(TRY_CAST(x AS DOUBLE) / 100.0 * ss) AS BIGINT) * 1024) AS caps
  FROM cfg0
), d AS (SELECT DISTINCT ON (run_id, stage, slot, pos) * FROM savepoints),
raw AS (SELECT run_id, stage, slot, count(*) AS total FROM savepoints GROUP BY ALL)
SELECT d.run_id, d.stage, d.slot, count(*) AS entries, any_value(raw.total) - count(*) AS repeats,
       max(d.pos) + 1 - count(*) AS pos_holes,
       count(*) FILTER (WHERE c.start_offset IS NOT NULL AND d.seq >= c.start_offset) AS above_offset,
       CASE WHEN any_value(c.run_id) IS NULL OR NOT any_value(c.valid) OR d.stage NOT BETWEEN 1 AND 5 THEN NULL
            ELSE count(*) > any_value(c.caps)[d.stage] END AS over_capacity,
       any_value(c.run_id) IS NULL AS unknown_run
FROM d JOIN raw USING (run_id, stage, slot) LEFT JOIN cfg c USING (run_id)
GROUP BY d.run_id, d.stage, d.slot
