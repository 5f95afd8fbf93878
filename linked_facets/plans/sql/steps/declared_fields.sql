SELECT collection, unnest(string_split(names, ' ')) AS field, field_type, is_list
FROM (VALUES
    ('activities', 'long', false, 'activity_id molregno assay_id doc_id standard_flag'),
    ('activities', 'double', false, 'standard_value'),
    ('activities', 'boolean', false, 'inactive'),
    ('activities', 'english', false, 'activity_comment'),
    ('activities', 'keyword', false, 'standard_relation standard_units standard_type'),
    ('activities', 'keyword', false, 'data_validity_comment'),
    ('assays', 'long', false, 'assay_id tid confidence_score doc_id'),
    ('assays', 'english', false, 'description'),
    ('assays', 'keyword', false, 'assay_type assay_category public_id relationship_type'),
    ('assays', 'keyword', false, 'assay_test_type assay_organism assay_strain assay_tissue'),
    ('assays', 'keyword', false, 'assay_subcellular_fraction assay_desc relationship_desc'),
    ('molecules', 'long', false, 'molregno therapeutic_flag chirality inorganic_flag'),
    ('molecules', 'long', false, 'polymer_flag availability_type aromatic_rings hba hba_lipinski'),
    ('molecules', 'long', false, 'hbd hbd_lipinski heavy_atoms num_alerts'),
    ('molecules', 'long', false, 'num_lipinski_ro5_violations num_ro5_violations rtb'),
    ('molecules', 'long', false, 'max_phase_for_ind'),
    ('molecules', 'double', false, 'acd_logd acd_logp acd_most_apka acd_most_bpka alogp'),
    ('molecules', 'double', false, 'full_mwt mw_freebase mw_monoisotopic psa qed_weighted'),
    ('molecules', 'year', false, 'usan_year'),
    ('molecules', 'standard', false, 'description ro3_pass'),
    ('molecules', 'keyword', false, 'pref_name public_id molecule_type indication_class'),
    ('molecules', 'keyword', false, 'structure_type canonical_smiles helm_notation'),
    ('molecules', 'keyword', false, 'full_molformula molecular_species'),
    ('molecules', 'long', true, 'compound_doc_id'),
    ('molecules', 'keyword', true, 'synonyms efo_id efo_term mesh_id mesh_heading compound_name'),
    ('molecules', 'keyword', true, 'compound_source_description src_short_name'),
    ('papers', 'long', false, 'doc_id'),
    ('papers', 'year', false, 'year'),
    ('papers', 'english', false, 'title abstract'),
    ('papers', 'keyword', false, 'journal volume issue first_page pubmed_id last_page doi'),
    ('papers', 'keyword', false, 'public_id authors doc_type'),
    ('target', 'long', false, 'tid'),
    ('target', 'keyword', false, 'pref_name organism public_id target_type accession'),
    ('target', 'keyword', true, 'synonyms')
) AS declared(collection, field_type, is_list, names)
