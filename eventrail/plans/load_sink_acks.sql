-- Distinct acks that match an emission.
SELECT DISTINCT a.* FROM sink_acks a
WHERE EXISTS (SELECT 1 FROM emissions e WHERE e.run_id = a.run_id AND e.seq = a.seq AND e.incarnation = a.incarnation)
