, pieces AS (
    SELECT run_id, region_window_minutes,
           list_filter(regexp_split_to_array(trim(geofence_box), '[,\s]+'), lambda p: p <> '') AS p
    FROM run_params
),
box AS (
    SELECT *, len(p) = 4 AND list_bool_and(list_transform(p, lambda x: regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)'))) AS four
    FROM pieces
),
nums AS (
    SELECT *,
        CASE WHEN four THEN CAST(p[1] AS DOUBLE) END AS a, CASE WHEN four THEN CAST(p[2] AS DOUBLE) END AS b,
        CASE WHEN four THEN CAST(p[3] AS DOUBLE) END AS c, CASE WHEN four THEN CAST(p[4] AS DOUBLE) END AS d,
        regexp_replace(region_window_minutes, '^\s+|\s+$', '', 'g') AS wtext
    FROM box
),
checked AS (
    SELECT *,
        CASE WHEN NOT four THEN 'not four numbers' WHEN NOT (a < b AND c < d) THEN 'min not below max' END AS box_error,
        CASE WHEN NOT regexp_full_match(wtext, '[+-]?\d+') THEN 'not an integer'
             WHEN CAST(wtext AS BIGINT) < 1 THEN 'not positive' END AS window_error
    FROM nums
)
SELECT run_id,
       CASE WHEN box_error IS NULL THEN a END AS lat_min, CASE WHEN box_error IS NULL THEN b END AS lat_max,
       CASE WHEN box_error IS NULL THEN c END AS lon_min, CASE WHEN box_error IS NULL THEN d END AS lon_max,
       box_error,
       CASE WHEN window_error IS NULL THEN CAST(wtext AS INTEGER) END AS window_minutes, window_error
FROM checked
