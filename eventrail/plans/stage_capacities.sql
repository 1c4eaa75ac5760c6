-- Per valid run and stage: units of the budget and capacity in entries.
WITH r AS (
  SELECT run_id, coalesce(statesize, 0) AS ss,
         list_transform(string_split(coalesce(stateratio, '20,20,20,20,20'), ','), lambda x: trim(x)) AS items
  FROM bench_runs
), s AS (
  SELECT run_id, ss, items, unnest(range(1, 6)) AS stage FROM r
), u AS (
  SELECT *, CASE WHEN regexp_matches(items[stage], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                 THEN CAST(trunc(CAST(items[stage] AS DOUBLE) / 100.0 * ss) AS BIGINT) END AS units
  FROM s WHERE len(items) >= 5
), bad AS (
  SELECT DISTINCT run_id FROM u WHERE units IS NULL OR units < 0 OR ss < 0
)
SELECT run_id, CAST(stage AS INTEGER) AS stage, units, units * 1024 AS capacity
FROM u WHERE run_id NOT IN (SELECT run_id FROM bad)
