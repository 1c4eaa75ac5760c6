-- Per topic: records, distinct numbers, repeats, missing numbers, percentiles, malformed.
WITH raw AS (
  SELECT *, TRY_CAST(value AS VARCHAR) AS txt FROM consumed_records
), good AS (
  SELECT topic, kafka_partition, kafka_offset, record_ts,
         TRY_CAST(regexp_extract(txt, '^(-?[0-9]+),(-?[0-9]+\.[0-9]+(E-?[0-9]+)?)$', 1) AS BIGINT) AS seq,
         CAST(regexp_extract(txt, '^(-?[0-9]+),(-?[0-9]+\.[0-9]+(E-?[0-9]+)?)$', 2) AS DOUBLE) AS latency
  FROM raw WHERE txt IS NOT NULL AND regexp_matches(txt, '^(-?[0-9]+),(-?[0-9]+\.[0-9]+(E-?[0-9]+)?)$')
), dec AS (
  SELECT *, CAST(round(latency * 1000000) AS BIGINT) AS latency_ms FROM good WHERE seq IS NOT NULL
)
, r AS (SELECT topic, latency_ms, row_number() OVER (PARTITION BY topic ORDER BY latency_ms) AS rn, count(*) OVER (PARTITION BY topic) AS n FROM dec)
, p AS (SELECT topic, min(latency_ms) FILTER (WHERE rn * 100 >= 50 * n) AS p50_ms, min(latency_ms) FILTER (WHERE rn * 100 >= 99 * n) AS p99_ms FROM r GROUP BY topic)
, b AS (SELECT topic, count(*) AS records, count(DISTINCT seq) AS distinct_seq, max(seq) - min(seq) + 1 AS span FROM dec GROUP BY topic)
, m AS (SELECT topic, count(*) AS total FROM consumed_records GROUP BY topic)
SELECT b.topic, records, distinct_seq, records - distinct_seq AS repeats, span - distinct_seq AS missing,
       p50_ms, p99_ms, m.total - records AS malformed
FROM b JOIN p USING (topic) JOIN m USING (topic)
