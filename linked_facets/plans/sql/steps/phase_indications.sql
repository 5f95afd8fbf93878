-- uses: top_phases
SELECT
    phase, efo_term, phase_n, count(*) AS n,
    row_number() OVER (PARTITION BY phase ORDER BY count(*) DESC, efo_term) AS rank
FROM (SELECT max_phase_for_ind AS phase, unnest(efo_term) AS efo_term FROM selection)
JOIN top_phases USING (phase)
GROUP BY phase, efo_term, phase_n
QUALIFY rank <= 10
