-- Canonical dump rows as a typed ledger.
SELECT ledger, CAST(offset_key AS BIGINT) AS seq, CAST(first_value AS BIGINT) AS first_ms
FROM ledger_dump
WHERE regexp_matches(offset_key, '^(0|[1-9][0-9]{0,18})$') AND regexp_matches(first_value, '^[0-9]{1,19}$')
