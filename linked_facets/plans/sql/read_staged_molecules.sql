-- uses: declared_fields, winning_lines
WITH documents AS (
    SELECT line_no, doc FROM winning_lines WHERE collection = 'molecules'
), scalars AS (
    SELECT line_no, unnest(json_transform(doc, '{
        "molregno": "BIGINT", "pref_name": "VARCHAR", "public_id": "VARCHAR",
        "therapeutic_flag": "BIGINT", "molecule_type": "VARCHAR", "chirality": "BIGINT",
        "inorganic_flag": "BIGINT", "polymer_flag": "BIGINT", "indication_class": "VARCHAR",
        "structure_type": "VARCHAR", "usan_year": "BIGINT", "availability_type": "BIGINT",
        "canonical_smiles": "VARCHAR", "description": "VARCHAR", "helm_notation": "VARCHAR",
        "acd_logd": "DOUBLE", "acd_logp": "DOUBLE", "acd_most_apka": "DOUBLE",
        "acd_most_bpka": "DOUBLE", "alogp": "DOUBLE", "full_mwt": "DOUBLE",
        "mw_freebase": "DOUBLE", "mw_monoisotopic": "DOUBLE", "psa": "DOUBLE",
        "qed_weighted": "DOUBLE", "aromatic_rings": "BIGINT", "hba": "BIGINT",
        "hba_lipinski": "BIGINT", "hbd": "BIGINT", "hbd_lipinski": "BIGINT",
        "heavy_atoms": "BIGINT", "num_alerts": "BIGINT", "num_lipinski_ro5_violations": "BIGINT",
        "num_ro5_violations": "BIGINT", "rtb": "BIGINT", "full_molformula": "VARCHAR",
        "molecular_species": "VARCHAR", "ro3_pass": "VARCHAR", "max_phase_for_ind": "BIGINT"
    }'))
    FROM documents
), lists AS (
    SELECT line_no, map_from_entries(list((field, nullif(list_sort(list_distinct(
        CASE WHEN json_type(doc, field) = 'ARRAY'
            THEN json_extract_string(json_extract(doc, field), '$[*]')
            ELSE [json_extract_string(doc, field)]
        END
    )), [])))) AS items
    FROM documents, declared_fields
    WHERE collection = 'molecules' AND is_list
    GROUP BY line_no
)
SELECT
    scalars.* EXCLUDE (line_no) REPLACE (make_date(usan_year, 1, 1) AS usan_year),
    items['synonyms'] AS synonyms,
    items['efo_id'] AS efo_id,
    items['efo_term'] AS efo_term,
    items['mesh_id'] AS mesh_id,
    items['mesh_heading'] AS mesh_heading,
    items['compound_name'] AS compound_name,
    list_sort(items['compound_doc_id']::BIGINT[]) AS compound_doc_id,
    items['compound_source_description'] AS compound_source_description,
    items['src_short_name'] AS src_short_name,
    line_no
FROM scalars JOIN lists USING (line_no)
