-- Measurements with exactly eight parsed points: id and z values in order.
WITH m AS (
    SELECT id, CASE WHEN ltrim(data) LIKE '[%' THEN
               CASE WHEN json_valid(data) THEN data
                    WHEN json_valid(replace(data, '''', '"')) THEN replace(data, '''', '"') END END AS j
    FROM area_objects WHERE kind = 'measurement'
), pts AS (
    SELECT id, from_json(j, '[{"x":"DOUBLE","y":"DOUBLE","z":"DOUBLE"}]') AS p FROM m WHERE j IS NOT NULL
)
SELECT id, p[1].z AS z1, p[2].z AS z2, p[3].z AS z3, p[4].z AS z4, p[5].z AS z5, p[6].z AS z6, p[7].z AS z7,
       p[8].z AS z8
FROM pts WHERE len(p) = 8
