-- uses: measurements
WITH hits AS (
    SELECT molregno, tid, count(*) OVER (PARTITION BY tid) AS n
    FROM (SELECT DISTINCT molregno, tid FROM measurements WHERE standard_value <= 100)
)
SELECT
    a.tid AS tid_a, b.tid AS tid_b, a.n AS n_a, b.n AS n_b,
    count(*) AS n_shared,
    n_shared / (n_a + n_b - n_shared) AS jaccard
FROM hits a JOIN hits b ON a.molregno = b.molregno AND a.tid < b.tid
GROUP BY a.tid, b.tid, a.n, b.n
HAVING n_shared >= 3 AND 5 * n_shared >= n_a + n_b - n_shared
