-- Resolved settings and validity of each run.
WITH r AS (
  SELECT run_id, job, topic, coalesce(statesize, 0) AS ss,
         list_transform(string_split(coalesce(stateratio, '20,20,20,20,20'), ','), lambda x: trim(x)) AS items
  FROM bench_runs
), u AS (
  SELECT *, list_transform(items[1:5], lambda x: CASE WHEN regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                                THEN trunc(CAST(x AS DOUBLE) / 100.0 * ss) END) AS units
  FROM r
)
SELECT run_id,
       CASE WHEN job = 'keyed' THEN NULL ELSE coalesce(topic, 'test') END AS topic_resolved,
       ss AS statesize_resolved,
       reason IS NULL AS valid, reason
FROM (
  SELECT *, CASE WHEN ss < 0 THEN 'negative statesize'
                 WHEN len(items) < 5 THEN 'fewer than five ratios'
                 WHEN list_bool_or(list_transform(items[1:5], lambda x: NOT regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))) THEN 'ratio not a number'
                 WHEN list_bool_or(list_transform(units, lambda x: x < 0)) THEN 'negative stage size'
            END AS reason
  FROM u
)
