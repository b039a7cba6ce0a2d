WITH sizes AS (
    SELECT count(*) FILTER (fips IS DISTINCT FROM 6059 AND fips IS DISTINCT FROM 6111) AS other,
           count(*) FILTER (fips = 6059) AS oc, count(*) FILTER (fips = 6111) AS vc FROM parcel_properties
),
-- Two of the three flag points share a cluster: the two whose union costs least.
costs AS (
    SELECT other * oc / (other + oc) AS join_oc, other * vc / (other + vc) AS join_vc, 2 * oc * vc / (oc + vc) AS apart FROM sizes
),
cells AS (
    SELECT fips, longitude, latitude, min(longitude) OVER () AS x0, max(longitude) OVER () AS x1,
           min(latitude) OVER () AS y0, max(latitude) OVER () AS y1
    FROM parcel_properties WHERE longitude IS NOT NULL AND latitude IS NOT NULL
)
SELECT CAST(least(floor(50 * (longitude - x0) / (x1 - x0)), 49) AS INTEGER) AS x_bin,
       CAST(least(floor(50 * (latitude - y0) / (y1 - y0)), 49) AS INTEGER) AS y_bin,
       -- Clusters are numbered by their mean flags, Orange before Ventura.
       CASE WHEN join_vc <= least(join_oc, apart) THEN CASE WHEN fips = 6059 THEN 1 ELSE 0 END
            WHEN join_oc <= apart THEN CASE WHEN fips = 6111 THEN 0 ELSE 1 END
            ELSE CASE WHEN fips IN (6059, 6111) THEN 1 ELSE 0 END END AS cluster,
       count(*) AS points
FROM cells, costs GROUP BY ALL
