-- uses: top_sources
SELECT
    src_short_name, efo_term, source_n, count(*) AS n,
    row_number() OVER (PARTITION BY src_short_name ORDER BY count(*) DESC, efo_term) AS rank
FROM (SELECT molregno, unnest(src_short_name) AS src_short_name FROM selection)
JOIN (SELECT molregno, unnest(efo_term) AS efo_term FROM selection) USING (molregno)
JOIN top_sources USING (src_short_name)
GROUP BY src_short_name, efo_term, source_n
QUALIFY rank <= 10
