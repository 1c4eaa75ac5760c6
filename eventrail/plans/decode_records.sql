-- Well-formed consumed records parsed into seq and latency.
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
SELECT topic, kafka_partition, kafka_offset, seq, latency, latency_ms FROM dec
