SELECT src_short_name, count(*) AS source_n
FROM (SELECT unnest(src_short_name) AS src_short_name FROM selection)
GROUP BY src_short_name ORDER BY source_n DESC, src_short_name LIMIT 5
