SELECT assays.*, kind.description AS assay_desc, link.description AS relationship_desc
FROM assays
JOIN code_lists kind ON kind.code_set = 'assay_type' AND kind.code = assay_type
JOIN code_lists link ON link.code_set = 'relationship_type' AND link.code = relationship_type
