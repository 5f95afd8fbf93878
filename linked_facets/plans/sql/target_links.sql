-- uses: build_targets
SELECT
    tid,
    accession,
    'https://registry.example/target/' || encoded[1] AS registry_url,
    'https://proteins.example/entry/' || encoded[2] AS protein_url
FROM (
    SELECT *, list_transform(
        [public_id, accession],
        lambda id: replace(replace(replace(url_encode(id), '%20', '+'), '%2A', '*'), '~', '%7E')
    ) AS encoded
    FROM build_targets
)
