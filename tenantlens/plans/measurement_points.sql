-- One row per parsed point of each measurement with its 1-based position.
WITH m AS (
    SELECT id, CASE WHEN ltrim(data) LIKE '[%' THEN
               CASE WHEN json_valid(data) THEN data
                    WHEN json_valid(replace(data, '''', '"')) THEN replace(data, '''', '"') END END AS j
    FROM area_objects WHERE kind = 'measurement'
), pts AS (
    SELECT id, from_json(j, '[{"x":"DOUBLE","y":"DOUBLE","z":"DOUBLE"}]') AS p FROM m WHERE j IS NOT NULL
), e AS (
    SELECT id, generate_subscripts(p, 1) AS i, unnest(p) AS pt FROM pts
)
SELECT id, CAST(i AS INTEGER) AS point_no, pt.x AS x, pt.y AS y, pt.z AS z FROM e
