-- uses: build_assays
SELECT * FROM target_dictionary
WHERE tid IN (SELECT tid FROM build_assays WHERE confidence_score >= 7)
