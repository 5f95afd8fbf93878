SELECT max_phase_for_ind AS phase, count(*) AS phase_n
FROM selection
WHERE phase IS NOT NULL
GROUP BY phase ORDER BY phase_n DESC, phase LIMIT 5
