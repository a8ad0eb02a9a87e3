SELECT neighbourhood, json_extract_string(geometry, '$.type') AS geometry_type,
    CAST(json_array_length(geometry, '$.coordinates') AS BIGINT) AS n_polygons,
    CAST(list_sum(list_transform(CAST(json_extract(geometry, '$.coordinates[*][*]') AS JSON[]), lambda r: json_array_length(r))) AS BIGINT) AS n_points
FROM boundaries
