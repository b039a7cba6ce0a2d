WITH pts AS (
    SELECT CASE WHEN fips = 6059 THEN 1 ELSE 0 END AS oc, CASE WHEN fips = 6111 THEN 1 ELSE 0 END AS vc
    FROM parcel_properties),
c AS (SELECT count(*) FILTER (WHERE oc = 0 AND vc = 0) AS na, count(*) FILTER (WHERE oc = 1) AS nb,
             count(*) FILTER (WHERE vc = 1) AS nc, (var_pop(oc) + var_pop(vc)) * count(*) AS total FROM pts),
k2 AS (SELECT least(coalesce(na * nb / nullif(na + nb, 0), 0),
                    coalesce(na * nc / nullif(na + nc, 0), 0),
                    coalesce(2.0 * nb * nc / nullif(nb + nc, 0), 0)) AS w FROM c)
SELECT CAST(k AS INTEGER) AS k, CASE WHEN k = 1 THEN c.total WHEN k = 2 THEN k2.w ELSE 0.0 END AS wcss
FROM range(1, 7) t(k), c, k2
