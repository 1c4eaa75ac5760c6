-- Every emission row, repeats included.
SELECT count(*) AS rows_seen FROM emissions
