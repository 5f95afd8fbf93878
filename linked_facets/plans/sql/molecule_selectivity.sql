-- uses: measurements
WITH ranked AS (
    SELECT
        molregno,
        count(*) AS n_targets,
        list(tid ORDER BY value, tid) AS tids,
        list(value ORDER BY value, tid) AS lows
    FROM (SELECT molregno, tid, min(standard_value) AS value FROM measurements GROUP BY ALL)
    GROUP BY molregno
)
SELECT
    molregno, n_targets,
    tids[1] AS best_tid, lows[1] AS best_value,
    tids[2] AS second_tid, lows[2] AS second_value,
    lows[2] / lows[1] AS fold
FROM ranked
WHERE n_targets >= 2
