WITH m AS (
(SELECT 'unitcnt' AS "column", CAST(unitcnt AS DOUBLE) AS mode, count(*) AS mode_count FROM parcel_properties
   WHERE unitcnt IS NOT NULL GROUP BY unitcnt ORDER BY count(*) DESC, unitcnt LIMIT 1)
UNION ALL (SELECT 'yearbuilt' AS "column", CAST(yearbuilt AS DOUBLE) AS mode, count(*) AS mode_count FROM parcel_properties
   WHERE yearbuilt IS NOT NULL GROUP BY yearbuilt ORDER BY count(*) DESC, yearbuilt LIMIT 1)
UNION ALL (SELECT 'regionidzip' AS "column", CAST(regionidzip AS DOUBLE) AS mode, count(*) AS mode_count FROM parcel_properties
   WHERE regionidzip IS NOT NULL GROUP BY regionidzip ORDER BY count(*) DESC, regionidzip LIMIT 1)
UNION ALL (SELECT 'regionidcounty' AS "column", CAST(regionidcounty AS DOUBLE) AS mode, count(*) AS mode_count FROM parcel_properties
   WHERE regionidcounty IS NOT NULL GROUP BY regionidcounty ORDER BY count(*) DESC, regionidcounty LIMIT 1)
)
SELECT parcelid, coalesce(unitcnt, (SELECT mode FROM m WHERE "column" = 'unitcnt')) AS unitcnt, coalesce(yearbuilt, (SELECT mode FROM m WHERE "column" = 'yearbuilt')) AS yearbuilt, coalesce(regionidzip, (SELECT mode FROM m WHERE "column" = 'regionidzip')) AS regionidzip, coalesce(regionidcounty, (SELECT mode FROM m WHERE "column" = 'regionidcounty')) AS regionidcounty
FROM parcel_properties
