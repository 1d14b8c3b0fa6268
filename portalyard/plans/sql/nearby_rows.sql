WITH points AS (
    SELECT path, record_no, arg_min(string_split(value[8:-2], ' '), cid)::DOUBLE[] AS point
    FROM cells
    WHERE regexp_full_match(value, replace('POINT \(# #\)', '#', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
    GROUP BY ALL
),
coordinates AS (
    SELECT path, record_no,
        first(number ORDER BY cid) FILTER (label IN ('lon', 'longitude', 'easting')) AS own_lon,
        first(number ORDER BY cid) FILTER (label IN ('lat', 'latitude', 'northing')) AS own_lat
    FROM cells
    GROUP BY ALL
),
located AS (
    SELECT path, record_no, coalesce(point[1], own_lon) AS lon, coalesce(point[2], own_lat) AS lat
    FROM coordinates LEFT JOIN points USING (path, record_no)
    WHERE abs(lon) <= 180 AND abs(lat) <= 90
),
neighbours AS (
    SELECT path, record_no, count(*) AS n_near, min({'metres': metres, 'path': other, 'number': number}) AS nearest
    FROM (
        SELECT a.path, a.record_no, b.path AS other, b.record_no AS number,
            round(2 * 6371000 * asin(least(1, sqrt(sin(radians(a.lat - b.lat) / 2) ^ 2
                + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2))))::INT AS metres
        FROM located AS a JOIN located AS b ON a.path <> b.path AND b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    )
    WHERE metres <= 1000
    GROUP BY ALL
)
SELECT located.*, coalesce(n_near, 0) AS n_near,
    nearest.path AS near_path, nearest.number AS near_record_no, nearest.metres AS distance_m
FROM located LEFT JOIN neighbours USING (path, record_no)
