SELECT
    tid, pref_name, organism, target_type,
    (SELECT count(*) FROM assays WHERE assays.tid = t.tid) AS n_assays
FROM target_dictionary t
WHERE NOT EXISTS (SELECT 1 FROM assays JOIN activities USING (assay_id) WHERE assays.tid = t.tid)
