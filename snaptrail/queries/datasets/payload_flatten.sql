WITH parsed AS (
    SELECT
        id,
        [resource, classification, metadata, owner] AS texts,
        [
            CASE
                -- DuckDB tolerates a comma before a closing bracket, but JSON does not.
                WHEN regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]')
                    THEN NULL
                WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL)
            END
            FOR text IN texts
        ] AS objects,
        objects[1] AS asset,
        objects[2] AS subject,
        objects[3] AS terms,
        objects[4] AS publisher
    FROM {{last_rows}}
)
SELECT
    id,
    if(json_type(asset, 'type') = 'VARCHAR', asset ->> 'type', NULL) AS asset_type,
    if(json_type(asset, 'parent_id') = 'VARCHAR', asset ->> 'parent_id', NULL) AS parent_id,
    if(json_type(asset, 'columns') = 'ARRAY', json_array_length(asset, 'columns'), NULL)::INTEGER
        AS column_count,
    if(json_type(subject, 'category') = 'VARCHAR', subject ->> 'category', NULL) AS category,
    if(json_type(subject, 'keywords') = 'ARRAY', json_array_length(subject, 'keywords'), NULL)::INT
        AS keyword_count,
    if(json_type(terms, 'license') = 'VARCHAR', terms ->> 'license', NULL) AS license,
    if(json_type(publisher, 'id') = 'VARCHAR', publisher ->> 'id', NULL) AS owner_id,
    if(json_type(publisher, 'display_name') = 'VARCHAR', publisher ->> 'display_name', NULL)
        AS owner_name,
    (list_count(texts) - list_count(objects))::INTEGER AS broken_count
FROM parsed
