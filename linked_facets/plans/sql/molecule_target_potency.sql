-- uses: measurements
SELECT
    molregno, tid,
    count(*) AS n,
    count(DISTINCT assay_id) AS n_assays,
    min(potency) AS min_potency,
    median(potency) AS median_potency,
    max(potency) AS max_potency
FROM measurements
GROUP BY molregno, tid
