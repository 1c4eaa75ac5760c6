-- Counts of event numbers per consumed run by the logs that hold them.
WITH runs AS (
  SELECT run_id FROM bench_runs WHERE job IN ('routed', 'smoke') AND run_id IN (SELECT run_id FROM consumer_log)
), em AS (SELECT DISTINCT run_id, seq FROM emissions), ak AS (SELECT DISTINCT run_id, seq FROM sink_acks
), rd AS (
  SELECT run_id, seq, count(DISTINCT (kafka_partition, kafka_offset)) AS places, bool_or(times > 1) AS reread
  FROM (SELECT run_id, seq, kafka_partition, kafka_offset, count(DISTINCT read_ms) AS times
        FROM consumer_log GROUP BY ALL) GROUP BY run_id, seq
), ev AS (
  SELECT run_id, a.seq IS NOT NULL AS acked, r.seq IS NOT NULL AS read, coalesce(places > 1, false) AS redelivered,
         coalesce(reread, false) AS reread
  FROM em LEFT JOIN ak a USING (run_id, seq) LEFT JOIN rd r USING (run_id, seq)
), unknown AS (SELECT run_id, count(*) AS n FROM rd ANTI JOIN em USING (run_id, seq) GROUP BY run_id)
SELECT run_id, count(acked) AS emitted, count_if(acked) AS acked, count_if(read) AS read,
       count_if(acked AND NOT read) AS unread, count_if(read AND NOT acked) AS unlogged,
       count_if(redelivered) AS redelivered, count_if(reread) AS reread, coalesce(any_value(n), 0) AS unknown
FROM runs LEFT JOIN ev USING (run_id) LEFT JOIN unknown USING (run_id) GROUP BY run_id
