-- Per topic partition: offsets, holes and records older than the previous offset.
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
, o AS (SELECT topic, kafka_partition, kafka_offset, record_ts,
               lag(record_ts) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS prev_ts
        FROM consumed_records)
SELECT topic, kafka_partition, count(*) AS records, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS offset_holes,
       count(*) FILTER (WHERE record_ts < prev_ts) AS ts_regressions
FROM o GROUP BY topic, kafka_partition
