-- Every element of the products array of every readable catalog release.
WITH listed AS (
    SELECT release_no, CASE WHEN json_valid(document) THEN json_extract(document, '$.products[*]') END AS entries
    FROM catalog_files
), flat AS (
    SELECT release_no, generate_subscripts(entries, 1) - 1 AS position, unnest(entries) AS entry FROM listed
)
SELECT release_no, position::INTEGER AS position,
       CASE WHEN json_type(entry, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(entry ->> '$.id' AS BIGINT) END AS id,
       CASE WHEN json_type(entry, '$.category') = 'VARCHAR' THEN entry ->> '$.category' END AS category,
       CASE WHEN json_type(entry, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (entry ->> '$.price')::DOUBLE END AS price
FROM flat
