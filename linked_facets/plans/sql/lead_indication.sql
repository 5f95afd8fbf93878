SELECT * FROM drug_indication
WHERE molregno IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY molregno
    ORDER BY max_phase_for_ind DESC NULLS LAST,
        efo_term NULLS LAST, efo_id NULLS LAST, mesh_heading NULLS LAST, mesh_id NULLS LAST
)
