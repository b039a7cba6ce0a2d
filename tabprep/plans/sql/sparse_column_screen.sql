WITH kept AS (SELECT * FROM parcel_properties WHERE CAST(parcelid IS NOT NULL AS BIGINT) + CAST(id IS NOT NULL AS BIGINT) + CAST(airconditioningtypeid IS NOT NULL AS BIGINT) + CAST(architecturalstyletypeid IS NOT NULL AS BIGINT) + CAST(basementsqft IS NOT NULL AS BIGINT) + CAST(bathroomcnt IS NOT NULL AS BIGINT) + CAST(bedroomcnt IS NOT NULL AS BIGINT) + CAST(buildingclasstypeid IS NOT NULL AS BIGINT) + CAST(buildingqualitytypeid IS NOT NULL AS BIGINT) + CAST(calculatedbathnbr IS NOT NULL AS BIGINT) + CAST(calculatedfinishedsquarefeet IS NOT NULL AS BIGINT) + CAST(finishedsquarefeet12 IS NOT NULL AS BIGINT) + CAST(fips IS NOT NULL AS BIGINT) + CAST(fireplacecnt IS NOT NULL AS BIGINT) + CAST(fullbathcnt IS NOT NULL AS BIGINT) + CAST(garagecarcnt IS NOT NULL AS BIGINT) + CAST(heatingorsystemtypeid IS NOT NULL AS BIGINT) + CAST(latitude IS NOT NULL AS BIGINT) + CAST(longitude IS NOT NULL AS BIGINT) + CAST(lotsizesquarefeet IS NOT NULL AS BIGINT) + CAST(numberofstories IS NOT NULL AS BIGINT) + CAST(poolcnt IS NOT NULL AS BIGINT) + CAST(propertycountylandusecode IS NOT NULL AS BIGINT) + CAST(propertylandusetypeid IS NOT NULL AS BIGINT) + CAST(propertyzoningdesc IS NOT NULL AS BIGINT) + CAST(rawcensustractandblock IS NOT NULL AS BIGINT) + CAST(regionidcity IS NOT NULL AS BIGINT) + CAST(regionidcounty IS NOT NULL AS BIGINT) + CAST(regionidzip IS NOT NULL AS BIGINT) + CAST(roomcnt IS NOT NULL AS BIGINT) + CAST(storytypeid IS NOT NULL AS BIGINT) + CAST(threequarterbathnbr IS NOT NULL AS BIGINT) + CAST(typeconstructiontypeid IS NOT NULL AS BIGINT) + CAST(unitcnt IS NOT NULL AS BIGINT) + CAST(yardbuildingsqft17 IS NOT NULL AS BIGINT) + CAST(yearbuilt IS NOT NULL AS BIGINT) + CAST(structuretaxvaluedollarcnt IS NOT NULL AS BIGINT) + CAST(taxvaluedollarcnt IS NOT NULL AS BIGINT) + CAST(assessmentyear IS NOT NULL AS BIGINT) + CAST(landtaxvaluedollarcnt IS NOT NULL AS BIGINT) + CAST(taxamount IS NOT NULL AS BIGINT) + CAST(taxdelinquencyflag IS NOT NULL AS BIGINT) + CAST(taxdelinquencyyear IS NOT NULL AS BIGINT) + CAST(censustractandblock IS NOT NULL AS BIGINT) >= 22),
n AS (SELECT CAST(round_even(count(*) * 0.5, 0) AS BIGINT) AS required FROM parcel_properties),
c AS (SELECT 1 AS position, 'parcelid' AS "column", count(parcelid) AS non_null FROM kept
UNION ALL SELECT 2 AS position, 'id' AS "column", count(id) AS non_null FROM kept
UNION ALL SELECT 3 AS position, 'airconditioningtypeid' AS "column", count(airconditioningtypeid) AS non_null FROM kept
UNION ALL SELECT 4 AS position, 'architecturalstyletypeid' AS "column", count(architecturalstyletypeid) AS non_null FROM kept
UNION ALL SELECT 5 AS position, 'basementsqft' AS "column", count(basementsqft) AS non_null FROM kept
UNION ALL SELECT 6 AS position, 'bathroomcnt' AS "column", count(bathroomcnt) AS non_null FROM kept
UNION ALL SELECT 7 AS position, 'bedroomcnt' AS "column", count(bedroomcnt) AS non_null FROM kept
UNION ALL SELECT 8 AS position, 'buildingclasstypeid' AS "column", count(buildingclasstypeid) AS non_null FROM kept
UNION ALL SELECT 9 AS position, 'buildingqualitytypeid' AS "column", count(buildingqualitytypeid) AS non_null FROM kept
UNION ALL SELECT 10 AS position, 'calculatedbathnbr' AS "column", count(calculatedbathnbr) AS non_null FROM kept
UNION ALL SELECT 11 AS position, 'calculatedfinishedsquarefeet' AS "column", count(calculatedfinishedsquarefeet) AS non_null FROM kept
UNION ALL SELECT 12 AS position, 'finishedsquarefeet12' AS "column", count(finishedsquarefeet12) AS non_null FROM kept
UNION ALL SELECT 13 AS position, 'fips' AS "column", count(fips) AS non_null FROM kept
UNION ALL SELECT 14 AS position, 'fireplacecnt' AS "column", count(fireplacecnt) AS non_null FROM kept
UNION ALL SELECT 15 AS position, 'fullbathcnt' AS "column", count(fullbathcnt) AS non_null FROM kept
UNION ALL SELECT 16 AS position, 'garagecarcnt' AS "column", count(garagecarcnt) AS non_null FROM kept
UNION ALL SELECT 17 AS position, 'heatingorsystemtypeid' AS "column", count(heatingorsystemtypeid) AS non_null FROM kept
UNION ALL SELECT 18 AS position, 'latitude' AS "column", count(latitude) AS non_null FROM kept
UNION ALL SELECT 19 AS position, 'longitude' AS "column", count(longitude) AS non_null FROM kept
UNION ALL SELECT 20 AS position, 'lotsizesquarefeet' AS "column", count(lotsizesquarefeet) AS non_null FROM kept
UNION ALL SELECT 21 AS position, 'numberofstories' AS "column", count(numberofstories) AS non_null FROM kept
UNION ALL SELECT 22 AS position, 'poolcnt' AS "column", count(poolcnt) AS non_null FROM kept
UNION ALL SELECT 23 AS position, 'propertycountylandusecode' AS "column", count(propertycountylandusecode) AS non_null FROM kept
UNION ALL SELECT 24 AS position, 'propertylandusetypeid' AS "column", count(propertylandusetypeid) AS non_null FROM kept
UNION ALL SELECT 25 AS position, 'propertyzoningdesc' AS "column", count(propertyzoningdesc) AS non_null FROM kept
UNION ALL SELECT 26 AS position, 'rawcensustractandblock' AS "column", count(rawcensustractandblock) AS non_null FROM kept
UNION ALL SELECT 27 AS position, 'regionidcity' AS "column", count(regionidcity) AS non_null FROM kept
UNION ALL SELECT 28 AS position, 'regionidcounty' AS "column", count(regionidcounty) AS non_null FROM kept
UNION ALL SELECT 29 AS position, 'regionidzip' AS "column", count(regionidzip) AS non_null FROM kept
UNION ALL SELECT 30 AS position, 'roomcnt' AS "column", count(roomcnt) AS non_null FROM kept
UNION ALL SELECT 31 AS position, 'storytypeid' AS "column", count(storytypeid) AS non_null FROM kept
UNION ALL SELECT 32 AS position, 'threequarterbathnbr' AS "column", count(threequarterbathnbr) AS non_null FROM kept
UNION ALL SELECT 33 AS position, 'typeconstructiontypeid' AS "column", count(typeconstructiontypeid) AS non_null FROM kept
UNION ALL SELECT 34 AS position, 'unitcnt' AS "column", count(unitcnt) AS non_null FROM kept
UNION ALL SELECT 35 AS position, 'yardbuildingsqft17' AS "column", count(yardbuildingsqft17) AS non_null FROM kept
UNION ALL SELECT 36 AS position, 'yearbuilt' AS "column", count(yearbuilt) AS non_null FROM kept
UNION ALL SELECT 37 AS position, 'structuretaxvaluedollarcnt' AS "column", count(structuretaxvaluedollarcnt) AS non_null FROM kept
UNION ALL SELECT 38 AS position, 'taxvaluedollarcnt' AS "column", count(taxvaluedollarcnt) AS non_null FROM kept
UNION ALL SELECT 39 AS position, 'assessmentyear' AS "column", count(assessmentyear) AS non_null FROM kept
UNION ALL SELECT 40 AS position, 'landtaxvaluedollarcnt' AS "column", count(landtaxvaluedollarcnt) AS non_null FROM kept
UNION ALL SELECT 41 AS position, 'taxamount' AS "column", count(taxamount) AS non_null FROM kept
UNION ALL SELECT 42 AS position, 'taxdelinquencyflag' AS "column", count(taxdelinquencyflag) AS non_null FROM kept
UNION ALL SELECT 43 AS position, 'taxdelinquencyyear' AS "column", count(taxdelinquencyyear) AS non_null FROM kept
UNION ALL SELECT 44 AS position, 'censustractandblock' AS "column", count(censustractandblock) AS non_null FROM kept)
SELECT CAST(position AS INTEGER) AS position, "column", non_null, n.required, non_null >= n.required AS kept FROM c, n
