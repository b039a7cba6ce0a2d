WITH vals AS (
SELECT 'parcelid' AS "column", CAST(parcelid AS DOUBLE) AS v FROM parcel_properties WHERE parcelid IS NOT NULL
UNION ALL SELECT 'id' AS "column", CAST(id AS DOUBLE) AS v FROM parcel_properties WHERE id IS NOT NULL
UNION ALL SELECT 'airconditioningtypeid' AS "column", CAST(airconditioningtypeid AS DOUBLE) AS v FROM parcel_properties WHERE airconditioningtypeid IS NOT NULL
UNION ALL SELECT 'architecturalstyletypeid' AS "column", CAST(architecturalstyletypeid AS DOUBLE) AS v FROM parcel_properties WHERE architecturalstyletypeid IS NOT NULL
UNION ALL SELECT 'basementsqft' AS "column", CAST(basementsqft AS DOUBLE) AS v FROM parcel_properties WHERE basementsqft IS NOT NULL
UNION ALL SELECT 'bathroomcnt' AS "column", CAST(bathroomcnt AS DOUBLE) AS v FROM parcel_properties WHERE bathroomcnt IS NOT NULL
UNION ALL SELECT 'bedroomcnt' AS "column", CAST(bedroomcnt AS DOUBLE) AS v FROM parcel_properties WHERE bedroomcnt IS NOT NULL
UNION ALL SELECT 'buildingclasstypeid' AS "column", CAST(buildingclasstypeid AS DOUBLE) AS v FROM parcel_properties WHERE buildingclasstypeid IS NOT NULL
UNION ALL SELECT 'buildingqualitytypeid' AS "column", CAST(buildingqualitytypeid AS DOUBLE) AS v FROM parcel_properties WHERE buildingqualitytypeid IS NOT NULL
UNION ALL SELECT 'calculatedbathnbr' AS "column", CAST(calculatedbathnbr AS DOUBLE) AS v FROM parcel_properties WHERE calculatedbathnbr IS NOT NULL
UNION ALL SELECT 'calculatedfinishedsquarefeet' AS "column", CAST(calculatedfinishedsquarefeet AS DOUBLE) AS v FROM parcel_properties WHERE calculatedfinishedsquarefeet IS NOT NULL
UNION ALL SELECT 'finishedsquarefeet12' AS "column", CAST(finishedsquarefeet12 AS DOUBLE) AS v FROM parcel_properties WHERE finishedsquarefeet12 IS NOT NULL
UNION ALL SELECT 'fips' AS "column", CAST(fips AS DOUBLE) AS v FROM parcel_properties WHERE fips IS NOT NULL
UNION ALL SELECT 'fireplacecnt' AS "column", CAST(fireplacecnt AS DOUBLE) AS v FROM parcel_properties WHERE fireplacecnt IS NOT NULL
UNION ALL SELECT 'fullbathcnt' AS "column", CAST(fullbathcnt AS DOUBLE) AS v FROM parcel_properties WHERE fullbathcnt IS NOT NULL
UNION ALL SELECT 'garagecarcnt' AS "column", CAST(garagecarcnt AS DOUBLE) AS v FROM parcel_properties WHERE garagecarcnt IS NOT NULL
UNION ALL SELECT 'heatingorsystemtypeid' AS "column", CAST(heatingorsystemtypeid AS DOUBLE) AS v FROM parcel_properties WHERE heatingorsystemtypeid IS NOT NULL
UNION ALL SELECT 'latitude' AS "column", CAST(latitude AS DOUBLE) AS v FROM parcel_properties WHERE latitude IS NOT NULL
UNION ALL SELECT 'longitude' AS "column", CAST(longitude AS DOUBLE) AS v FROM parcel_properties WHERE longitude IS NOT NULL
UNION ALL SELECT 'lotsizesquarefeet' AS "column", CAST(lotsizesquarefeet AS DOUBLE) AS v FROM parcel_properties WHERE lotsizesquarefeet IS NOT NULL
UNION ALL SELECT 'numberofstories' AS "column", CAST(numberofstories AS DOUBLE) AS v FROM parcel_properties WHERE numberofstories IS NOT NULL
UNION ALL SELECT 'poolcnt' AS "column", CAST(poolcnt AS DOUBLE) AS v FROM parcel_properties WHERE poolcnt IS NOT NULL
UNION ALL SELECT 'propertylandusetypeid' AS "column", CAST(propertylandusetypeid AS DOUBLE) AS v FROM parcel_properties WHERE propertylandusetypeid IS NOT NULL
UNION ALL SELECT 'rawcensustractandblock' AS "column", CAST(rawcensustractandblock AS DOUBLE) AS v FROM parcel_properties WHERE rawcensustractandblock IS NOT NULL
UNION ALL SELECT 'regionidcity' AS "column", CAST(regionidcity AS DOUBLE) AS v FROM parcel_properties WHERE regionidcity IS NOT NULL
UNION ALL SELECT 'regionidcounty' AS "column", CAST(regionidcounty AS DOUBLE) AS v FROM parcel_properties WHERE regionidcounty IS NOT NULL
UNION ALL SELECT 'regionidzip' AS "column", CAST(regionidzip AS DOUBLE) AS v FROM parcel_properties WHERE regionidzip IS NOT NULL
UNION ALL SELECT 'roomcnt' AS "column", CAST(roomcnt AS DOUBLE) AS v FROM parcel_properties WHERE roomcnt IS NOT NULL
UNION ALL SELECT 'storytypeid' AS "column", CAST(storytypeid AS DOUBLE) AS v FROM parcel_properties WHERE storytypeid IS NOT NULL
UNION ALL SELECT 'threequarterbathnbr' AS "column", CAST(threequarterbathnbr AS DOUBLE) AS v FROM parcel_properties WHERE threequarterbathnbr IS NOT NULL
UNION ALL SELECT 'typeconstructiontypeid' AS "column", CAST(typeconstructiontypeid AS DOUBLE) AS v FROM parcel_properties WHERE typeconstructiontypeid IS NOT NULL
UNION ALL SELECT 'unitcnt' AS "column", CAST(unitcnt AS DOUBLE) AS v FROM parcel_properties WHERE unitcnt IS NOT NULL
UNION ALL SELECT 'yardbuildingsqft17' AS "column", CAST(yardbuildingsqft17 AS DOUBLE) AS v FROM parcel_properties WHERE yardbuildingsqft17 IS NOT NULL
UNION ALL SELECT 'yearbuilt' AS "column", CAST(yearbuilt AS DOUBLE) AS v FROM parcel_properties WHERE yearbuilt IS NOT NULL
UNION ALL SELECT 'structuretaxvaluedollarcnt' AS "column", CAST(structuretaxvaluedollarcnt AS DOUBLE) AS v FROM parcel_properties WHERE structuretaxvaluedollarcnt IS NOT NULL
UNION ALL SELECT 'taxvaluedollarcnt' AS "column", CAST(taxvaluedollarcnt AS DOUBLE) AS v FROM parcel_properties WHERE taxvaluedollarcnt IS NOT NULL
UNION ALL SELECT 'assessmentyear' AS "column", CAST(assessmentyear AS DOUBLE) AS v FROM parcel_properties WHERE assessmentyear IS NOT NULL
UNION ALL SELECT 'landtaxvaluedollarcnt' AS "column", CAST(landtaxvaluedollarcnt AS DOUBLE) AS v FROM parcel_properties WHERE landtaxvaluedollarcnt IS NOT NULL
UNION ALL SELECT 'taxamount' AS "column", CAST(taxamount AS DOUBLE) AS v FROM parcel_properties WHERE taxamount IS NOT NULL
UNION ALL SELECT 'taxdelinquencyyear' AS "column", CAST(taxdelinquencyyear AS DOUBLE) AS v FROM parcel_properties WHERE taxdelinquencyyear IS NOT NULL
UNION ALL SELECT 'censustractandblock' AS "column", CAST(censustractandblock AS DOUBLE) AS v FROM parcel_properties WHERE censustractandblock IS NOT NULL
),
r0 AS (SELECT "column", min(v) AS lo, max(v) AS hi FROM vals GROUP BY "column"),
r AS (SELECT "column", CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM r0),
b AS (SELECT vals."column", CAST(least(greatest(floor((v - r.lo) / ((r.hi - r.lo) / 10)), 0), 9) AS INTEGER) AS bin
      FROM vals JOIN r ON r."column" = vals."column"),
grid AS (SELECT r."column", CAST(g.bin AS INTEGER) AS bin, r.lo + g.bin * (r.hi - r.lo) / 10 AS lower,
                r.lo + (g.bin + 1) * (r.hi - r.lo) / 10 AS upper
         FROM r, range(0, 10) g(bin)),
counts AS (SELECT "column", bin, count(*) AS rows FROM b GROUP BY ALL)
SELECT grid."column", grid.bin, grid.lower, grid.upper, CAST(NULL AS VARCHAR) AS value, coalesce(counts.rows, 0) AS rows
FROM grid LEFT JOIN counts ON counts."column" = grid."column" AND counts.bin = grid.bin
UNION ALL
SELECT 'propertycountylandusecode' AS "column", CAST(NULL AS INTEGER) AS bin, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper,
       propertycountylandusecode AS value, count(*) AS rows FROM parcel_properties WHERE propertycountylandusecode IS NOT NULL GROUP BY propertycountylandusecode
UNION ALL SELECT 'propertyzoningdesc' AS "column", CAST(NULL AS INTEGER) AS bin, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper,
       propertyzoningdesc AS value, count(*) AS rows FROM parcel_properties WHERE propertyzoningdesc IS NOT NULL GROUP BY propertyzoningdesc
UNION ALL SELECT 'taxdelinquencyflag' AS "column", CAST(NULL AS INTEGER) AS bin, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper,
       taxdelinquencyflag AS value, count(*) AS rows FROM parcel_properties WHERE taxdelinquencyflag IS NOT NULL GROUP BY taxdelinquencyflag
