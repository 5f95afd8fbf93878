-- uses: inhibitor_terms as query_terms, best_papers
SELECT * FROM best_papers
