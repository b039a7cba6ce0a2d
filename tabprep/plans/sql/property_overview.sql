SELECT CAST(position AS INTEGER) AS position, * EXCLUDE (position) FROM (
SELECT 1 AS position, 'parcelid' AS "column", 'bigint' AS type, count(*) AS rows, count(parcelid) AS non_null,
       avg(parcelid) AS mean, stddev_samp(parcelid) AS std, CAST(min(parcelid) AS DOUBLE) AS min, quantile_cont(parcelid, 0.25) AS q25,
       quantile_cont(parcelid, 0.5) AS q50, quantile_cont(parcelid, 0.75) AS q75, CAST(max(parcelid) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 2 AS position, 'id' AS "column", 'bigint' AS type, count(*) AS rows, count(id) AS non_null,
       avg(id) AS mean, stddev_samp(id) AS std, CAST(min(id) AS DOUBLE) AS min, quantile_cont(id, 0.25) AS q25,
       quantile_cont(id, 0.5) AS q50, quantile_cont(id, 0.75) AS q75, CAST(max(id) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 3 AS position, 'airconditioningtypeid' AS "column", 'bigint' AS type, count(*) AS rows, count(airconditioningtypeid) AS non_null,
       avg(airconditioningtypeid) AS mean, stddev_samp(airconditioningtypeid) AS std, CAST(min(airconditioningtypeid) AS DOUBLE) AS min, quantile_cont(airconditioningtypeid, 0.25) AS q25,
       quantile_cont(airconditioningtypeid, 0.5) AS q50, quantile_cont(airconditioningtypeid, 0.75) AS q75, CAST(max(airconditioningtypeid) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 4 AS position, 'architecturalstyletypeid' AS "column", 'bigint' AS type, count(*) AS rows, count(architecturalstyletypeid) AS non_null,
       avg(architecturalstyletypeid) AS mean, stddev_samp(architecturalstyletypeid) AS std, CAST(min(architecturalstyletypeid) AS DOUBLE) AS min, quantile_cont(architecturalstyletypeid, 0.25) AS q25,
       quantile_cont(architecturalstyletypeid, 0.5) AS q50, quantile_cont(architecturalstyletypeid, 0.75) AS q75, CAST(max(architecturalstyletypeid) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 5 AS position, 'basementsqft' AS "column", 'double' AS type, count(*) AS rows, count(basementsqft) AS non_null,
       avg(basementsqft) AS mean, stddev_samp(basementsqft) AS std, CAST(min(basementsqft) AS DOUBLE) AS min, quantile_cont(basementsqft, 0.25) AS q25,
       quantile_cont(basementsqft, 0.5) AS q50, quantile_cont(basementsqft, 0.75) AS q75, CAST(max(basementsqft) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 6 AS position, 'bathroomcnt' AS "column", 'double' AS type, count(*) AS rows, count(bathroomcnt) AS non_null,
       avg(bathroomcnt) AS mean, stddev_samp(bathroomcnt) AS std, CAST(min(bathroomcnt) AS DOUBLE) AS min, quantile_cont(bathroomcnt, 0.25) AS q25,
       quantile_cont(bathroomcnt, 0.5) AS q50, quantile_cont(bathroomcnt, 0.75) AS q75, CAST(max(bathroomcnt) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 7 AS position, 'bedroomcnt' AS "column", 'double' AS type, count(*) AS rows, count(bedroomcnt) AS non_null,
       avg(bedroomcnt) AS mean, stddev_samp(bedroomcnt) AS std, CAST(min(bedroomcnt) AS DOUBLE) AS min, quantile_cont(bedroomcnt, 0.25) AS q25,
       quantile_cont(bedroomcnt, 0.5) AS q50, quantile_cont(bedroomcnt, 0.75) AS q75, CAST(max(bedroomcnt) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 8 AS position, 'buildingclasstypeid' AS "column", 'bigint' AS type, count(*) AS rows, count(buildingclasstypeid) AS non_null,
       avg(buildingclasstypeid) AS mean, stddev_samp(buildingclasstypeid) AS std, CAST(min(buildingclasstypeid) AS DOUBLE) AS min, quantile_cont(buildingclasstypeid, 0.25) AS q25,
       quantile_cont(buildingclasstypeid, 0.5) AS q50, quantile_cont(buildingclasstypeid, 0.75) AS q75, CAST(max(buildingclasstypeid) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 9 AS position, 'buildingqualitytypeid' AS "column", 'double' AS type, count(*) AS rows, count(buildingqualitytypeid) AS non_null,
       avg(buildingqualitytypeid) AS mean, stddev_samp(buildingqualitytypeid) AS std, CAST(min(buildingqualitytypeid) AS DOUBLE) AS min, quantile_cont(buildingqualitytypeid, 0.25) AS q25,
       quantile_cont(buildingqualitytypeid, 0.5) AS q50, quantile_cont(buildingqualitytypeid, 0.75) AS q75, CAST(max(buildingqualitytypeid) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 10 AS position, 'calculatedbathnbr' AS "column", 'double' AS type, count(*) AS rows, count(calculatedbathnbr) AS non_null,
       avg(calculatedbathnbr) AS mean, stddev_samp(calculatedbathnbr) AS std, CAST(min(calculatedbathnbr) AS DOUBLE) AS min, quantile_cont(calculatedbathnbr, 0.25) AS q25,
       quantile_cont(calculatedbathnbr, 0.5) AS q50, quantile_cont(calculatedbathnbr, 0.75) AS q75, CAST(max(calculatedbathnbr) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 11 AS position, 'calculatedfinishedsquarefeet' AS "column", 'double' AS type, count(*) AS rows, count(calculatedfinishedsquarefeet) AS non_null,
       avg(calculatedfinishedsquarefeet) AS mean, stddev_samp(calculatedfinishedsquarefeet) AS std, CAST(min(calculatedfinishedsquarefeet) AS DOUBLE) AS min, quantile_cont(calculatedfinishedsquarefeet, 0.25) AS q25,
       quantile_cont(calculatedfinishedsquarefeet, 0.5) AS q50, quantile_cont(calculatedfinishedsquarefeet, 0.75) AS q75, CAST(max(calculatedfinishedsquarefeet) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 12 AS position, 'finishedsquarefeet12' AS "column", 'double' AS type, count(*) AS rows, count(finishedsquarefeet12) AS non_null,
       avg(finishedsquarefeet12) AS mean, stddev_samp(finishedsquarefeet12) AS std, CAST(min(finishedsquarefeet12) AS DOUBLE) AS min, quantile_cont(finishedsquarefeet12, 0.25) AS q25,
       quantile_cont(finishedsquarefeet12, 0.5) AS q50, quantile_cont(finishedsquarefeet12, 0.75) AS q75, CAST(max(finishedsquarefeet12) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 13 AS position, 'fips' AS "column", 'double' AS type, count(*) AS rows, count(fips) AS non_null,
       avg(fips) AS mean, stddev_samp(fips) AS std, CAST(min(fips) AS DOUBLE) AS min, quantile_cont(fips, 0.25) AS q25,
       quantile_cont(fips, 0.5) AS q50, quantile_cont(fips, 0.75) AS q75, CAST(max(fips) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 14 AS position, 'fireplacecnt' AS "column", 'double' AS type, count(*) AS rows, count(fireplacecnt) AS non_null,
       avg(fireplacecnt) AS mean, stddev_samp(fireplacecnt) AS std, CAST(min(fireplacecnt) AS DOUBLE) AS min, quantile_cont(fireplacecnt, 0.25) AS q25,
       quantile_cont(fireplacecnt, 0.5) AS q50, quantile_cont(fireplacecnt, 0.75) AS q75, CAST(max(fireplacecnt) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 15 AS position, 'fullbathcnt' AS "column", 'double' AS type, count(*) AS rows, count(fullbathcnt) AS non_null,
       avg(fullbathcnt) AS mean, stddev_samp(fullbathcnt) AS std, CAST(min(fullbathcnt) AS DOUBLE) AS min, quantile_cont(fullbathcnt, 0.25) AS q25,
       quantile_cont(fullbathcnt, 0.5) AS q50, quantile_cont(fullbathcnt, 0.75) AS q75, CAST(max(fullbathcnt) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 16 AS position, 'garagecarcnt' AS "column", 'double' AS type, count(*) AS rows, count(garagecarcnt) AS non_null,
       avg(garagecarcnt) AS mean, stddev_samp(garagecarcnt) AS std, CAST(min(garagecarcnt) AS DOUBLE) AS min, quantile_cont(garagecarcnt, 0.25) AS q25,
       quantile_cont(garagecarcnt, 0.5) AS q50, quantile_cont(garagecarcnt, 0.75) AS q75, CAST(max(garagecarcnt) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 17 AS position, 'heatingorsystemtypeid' AS "column", 'bigint' AS type, count(*) AS rows, count(heatingorsystemtypeid) AS non_null,
       avg(heatingorsystemtypeid) AS mean, stddev_samp(heatingorsystemtypeid) AS std, CAST(min(heatingorsystemtypeid) AS DOUBLE) AS min, quantile_cont(heatingorsystemtypeid, 0.25) AS q25,
       quantile_cont(heatingorsystemtypeid, 0.5) AS q50, quantile_cont(heatingorsystemtypeid, 0.75) AS q75, CAST(max(heatingorsystemtypeid) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 18 AS position, 'latitude' AS "column", 'double' AS type, count(*) AS rows, count(latitude) AS non_null,
       avg(latitude) AS mean, stddev_samp(latitude) AS std, CAST(min(latitude) AS DOUBLE) AS min, quantile_cont(latitude, 0.25) AS q25,
       quantile_cont(latitude, 0.5) AS q50, quantile_cont(latitude, 0.75) AS q75, CAST(max(latitude) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 19 AS position, 'longitude' AS "column", 'double' AS type, count(*) AS rows, count(longitude) AS non_null,
       avg(longitude) AS mean, stddev_samp(longitude) AS std, CAST(min(longitude) AS DOUBLE) AS min, quantile_cont(longitude, 0.25) AS q25,
       quantile_cont(longitude, 0.5) AS q50, quantile_cont(longitude, 0.75) AS q75, CAST(max(longitude) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 20 AS position, 'lotsizesquarefeet' AS "column", 'double' AS type, count(*) AS rows, count(lotsizesquarefeet) AS non_null,
       avg(lotsizesquarefeet) AS mean, stddev_samp(lotsizesquarefeet) AS std, CAST(min(lotsizesquarefeet) AS DOUBLE) AS min, quantile_cont(lotsizesquarefeet, 0.25) AS q25,
       quantile_cont(lotsizesquarefeet, 0.5) AS q50, quantile_cont(lotsizesquarefeet, 0.75) AS q75, CAST(max(lotsizesquarefeet) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 21 AS position, 'numberofstories' AS "column", 'double' AS type, count(*) AS rows, count(numberofstories) AS non_null,
       avg(numberofstories) AS mean, stddev_samp(numberofstories) AS std, CAST(min(numberofstories) AS DOUBLE) AS min, quantile_cont(numberofstories, 0.25) AS q25,
       quantile_cont(numberofstories, 0.5) AS q50, quantile_cont(numberofstories, 0.75) AS q75, CAST(max(numberofstories) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 22 AS position, 'poolcnt' AS "column", 'double' AS type, count(*) AS rows, count(poolcnt) AS non_null,
       avg(poolcnt) AS mean, stddev_samp(poolcnt) AS std, CAST(min(poolcnt) AS DOUBLE) AS min, quantile_cont(poolcnt, 0.25) AS q25,
       quantile_cont(poolcnt, 0.5) AS q50, quantile_cont(poolcnt, 0.75) AS q75, CAST(max(poolcnt) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 23 AS position, 'propertycountylandusecode' AS "column", 'string' AS type, (SELECT count(*) FROM parcel_properties) AS rows,
       count(propertycountylandusecode) AS non_null, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25,
       NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT propertycountylandusecode) AS "distinct",
       (SELECT propertycountylandusecode FROM parcel_properties WHERE propertycountylandusecode IS NOT NULL GROUP BY propertycountylandusecode ORDER BY count(*) DESC, propertycountylandusecode LIMIT 1) AS top,
       (SELECT count(*) FROM parcel_properties WHERE propertycountylandusecode IS NOT NULL GROUP BY propertycountylandusecode ORDER BY count(*) DESC, propertycountylandusecode LIMIT 1) AS top_count
FROM parcel_properties
UNION ALL SELECT 24 AS position, 'propertylandusetypeid' AS "column", 'bigint' AS type, count(*) AS rows, count(propertylandusetypeid) AS non_null,
       avg(propertylandusetypeid) AS mean, stddev_samp(propertylandusetypeid) AS std, CAST(min(propertylandusetypeid) AS DOUBLE) AS min, quantile_cont(propertylandusetypeid, 0.25) AS q25,
       quantile_cont(propertylandusetypeid, 0.5) AS q50, quantile_cont(propertylandusetypeid, 0.75) AS q75, CAST(max(propertylandusetypeid) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 25 AS position, 'propertyzoningdesc' AS "column", 'string' AS type, (SELECT count(*) FROM parcel_properties) AS rows,
       count(propertyzoningdesc) AS non_null, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25,
       NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT propertyzoningdesc) AS "distinct",
       (SELECT propertyzoningdesc FROM parcel_properties WHERE propertyzoningdesc IS NOT NULL GROUP BY propertyzoningdesc ORDER BY count(*) DESC, propertyzoningdesc LIMIT 1) AS top,
       (SELECT count(*) FROM parcel_properties WHERE propertyzoningdesc IS NOT NULL GROUP BY propertyzoningdesc ORDER BY count(*) DESC, propertyzoningdesc LIMIT 1) AS top_count
FROM parcel_properties
UNION ALL SELECT 26 AS position, 'rawcensustractandblock' AS "column", 'double' AS type, count(*) AS rows, count(rawcensustractandblock) AS non_null,
       avg(rawcensustractandblock) AS mean, stddev_samp(rawcensustractandblock) AS std, CAST(min(rawcensustractandblock) AS DOUBLE) AS min, quantile_cont(rawcensustractandblock, 0.25) AS q25,
       quantile_cont(rawcensustractandblock, 0.5) AS q50, quantile_cont(rawcensustractandblock, 0.75) AS q75, CAST(max(rawcensustractandblock) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 27 AS position, 'regionidcity' AS "column", 'double' AS type, count(*) AS rows, count(regionidcity) AS non_null,
       avg(regionidcity) AS mean, stddev_samp(regionidcity) AS std, CAST(min(regionidcity) AS DOUBLE) AS min, quantile_cont(regionidcity, 0.25) AS q25,
       quantile_cont(regionidcity, 0.5) AS q50, quantile_cont(regionidcity, 0.75) AS q75, CAST(max(regionidcity) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 28 AS position, 'regionidcounty' AS "column", 'double' AS type, count(*) AS rows, count(regionidcounty) AS non_null,
       avg(regionidcounty) AS mean, stddev_samp(regionidcounty) AS std, CAST(min(regionidcounty) AS DOUBLE) AS min, quantile_cont(regionidcounty, 0.25) AS q25,
       quantile_cont(regionidcounty, 0.5) AS q50, quantile_cont(regionidcounty, 0.75) AS q75, CAST(max(regionidcounty) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 29 AS position, 'regionidzip' AS "column", 'double' AS type, count(*) AS rows, count(regionidzip) AS non_null,
       avg(regionidzip) AS mean, stddev_samp(regionidzip) AS std, CAST(min(regionidzip) AS DOUBLE) AS min, quantile_cont(regionidzip, 0.25) AS q25,
       quantile_cont(regionidzip, 0.5) AS q50, quantile_cont(regionidzip, 0.75) AS q75, CAST(max(regionidzip) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 30 AS position, 'roomcnt' AS "column", 'double' AS type, count(*) AS rows, count(roomcnt) AS non_null,
       avg(roomcnt) AS mean, stddev_samp(roomcnt) AS std, CAST(min(roomcnt) AS DOUBLE) AS min, quantile_cont(roomcnt, 0.25) AS q25,
       quantile_cont(roomcnt, 0.5) AS q50, quantile_cont(roomcnt, 0.75) AS q75, CAST(max(roomcnt) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 31 AS position, 'storytypeid' AS "column", 'bigint' AS type, count(*) AS rows, count(storytypeid) AS non_null,
       avg(storytypeid) AS mean, stddev_samp(storytypeid) AS std, CAST(min(storytypeid) AS DOUBLE) AS min, quantile_cont(storytypeid, 0.25) AS q25,
       quantile_cont(storytypeid, 0.5) AS q50, quantile_cont(storytypeid, 0.75) AS q75, CAST(max(storytypeid) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 32 AS position, 'threequarterbathnbr' AS "column", 'double' AS type, count(*) AS rows, count(threequarterbathnbr) AS non_null,
       avg(threequarterbathnbr) AS mean, stddev_samp(threequarterbathnbr) AS std, CAST(min(threequarterbathnbr) AS DOUBLE) AS min, quantile_cont(threequarterbathnbr, 0.25) AS q25,
       quantile_cont(threequarterbathnbr, 0.5) AS q50, quantile_cont(threequarterbathnbr, 0.75) AS q75, CAST(max(threequarterbathnbr) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 33 AS position, 'typeconstructiontypeid' AS "column", 'bigint' AS type, count(*) AS rows, count(typeconstructiontypeid) AS non_null,
       avg(typeconstructiontypeid) AS mean, stddev_samp(typeconstructiontypeid) AS std, CAST(min(typeconstructiontypeid) AS DOUBLE) AS min, quantile_cont(typeconstructiontypeid, 0.25) AS q25,
       quantile_cont(typeconstructiontypeid, 0.5) AS q50, quantile_cont(typeconstructiontypeid, 0.75) AS q75, CAST(max(typeconstructiontypeid) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 34 AS position, 'unitcnt' AS "column", 'double' AS type, count(*) AS rows, count(unitcnt) AS non_null,
       avg(unitcnt) AS mean, stddev_samp(unitcnt) AS std, CAST(min(unitcnt) AS DOUBLE) AS min, quantile_cont(unitcnt, 0.25) AS q25,
       quantile_cont(unitcnt, 0.5) AS q50, quantile_cont(unitcnt, 0.75) AS q75, CAST(max(unitcnt) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 35 AS position, 'yardbuildingsqft17' AS "column", 'double' AS type, count(*) AS rows, count(yardbuildingsqft17) AS non_null,
       avg(yardbuildingsqft17) AS mean, stddev_samp(yardbuildingsqft17) AS std, CAST(min(yardbuildingsqft17) AS DOUBLE) AS min, quantile_cont(yardbuildingsqft17, 0.25) AS q25,
       quantile_cont(yardbuildingsqft17, 0.5) AS q50, quantile_cont(yardbuildingsqft17, 0.75) AS q75, CAST(max(yardbuildingsqft17) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 36 AS position, 'yearbuilt' AS "column", 'double' AS type, count(*) AS rows, count(yearbuilt) AS non_null,
       avg(yearbuilt) AS mean, stddev_samp(yearbuilt) AS std, CAST(min(yearbuilt) AS DOUBLE) AS min, quantile_cont(yearbuilt, 0.25) AS q25,
       quantile_cont(yearbuilt, 0.5) AS q50, quantile_cont(yearbuilt, 0.75) AS q75, CAST(max(yearbuilt) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 37 AS position, 'structuretaxvaluedollarcnt' AS "column", 'double' AS type, count(*) AS rows, count(structuretaxvaluedollarcnt) AS non_null,
       avg(structuretaxvaluedollarcnt) AS mean, stddev_samp(structuretaxvaluedollarcnt) AS std, CAST(min(structuretaxvaluedollarcnt) AS DOUBLE) AS min, quantile_cont(structuretaxvaluedollarcnt, 0.25) AS q25,
       quantile_cont(structuretaxvaluedollarcnt, 0.5) AS q50, quantile_cont(structuretaxvaluedollarcnt, 0.75) AS q75, CAST(max(structuretaxvaluedollarcnt) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 38 AS position, 'taxvaluedollarcnt' AS "column", 'double' AS type, count(*) AS rows, count(taxvaluedollarcnt) AS non_null,
       avg(taxvaluedollarcnt) AS mean, stddev_samp(taxvaluedollarcnt) AS std, CAST(min(taxvaluedollarcnt) AS DOUBLE) AS min, quantile_cont(taxvaluedollarcnt, 0.25) AS q25,
       quantile_cont(taxvaluedollarcnt, 0.5) AS q50, quantile_cont(taxvaluedollarcnt, 0.75) AS q75, CAST(max(taxvaluedollarcnt) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 39 AS position, 'assessmentyear' AS "column", 'double' AS type, count(*) AS rows, count(assessmentyear) AS non_null,
       avg(assessmentyear) AS mean, stddev_samp(assessmentyear) AS std, CAST(min(assessmentyear) AS DOUBLE) AS min, quantile_cont(assessmentyear, 0.25) AS q25,
       quantile_cont(assessmentyear, 0.5) AS q50, quantile_cont(assessmentyear, 0.75) AS q75, CAST(max(assessmentyear) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 40 AS position, 'landtaxvaluedollarcnt' AS "column", 'double' AS type, count(*) AS rows, count(landtaxvaluedollarcnt) AS non_null,
       avg(landtaxvaluedollarcnt) AS mean, stddev_samp(landtaxvaluedollarcnt) AS std, CAST(min(landtaxvaluedollarcnt) AS DOUBLE) AS min, quantile_cont(landtaxvaluedollarcnt, 0.25) AS q25,
       quantile_cont(landtaxvaluedollarcnt, 0.5) AS q50, quantile_cont(landtaxvaluedollarcnt, 0.75) AS q75, CAST(max(landtaxvaluedollarcnt) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 41 AS position, 'taxamount' AS "column", 'double' AS type, count(*) AS rows, count(taxamount) AS non_null,
       avg(taxamount) AS mean, stddev_samp(taxamount) AS std, CAST(min(taxamount) AS DOUBLE) AS min, quantile_cont(taxamount, 0.25) AS q25,
       quantile_cont(taxamount, 0.5) AS q50, quantile_cont(taxamount, 0.75) AS q75, CAST(max(taxamount) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 42 AS position, 'taxdelinquencyflag' AS "column", 'string' AS type, (SELECT count(*) FROM parcel_properties) AS rows,
       count(taxdelinquencyflag) AS non_null, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25,
       NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT taxdelinquencyflag) AS "distinct",
       (SELECT taxdelinquencyflag FROM parcel_properties WHERE taxdelinquencyflag IS NOT NULL GROUP BY taxdelinquencyflag ORDER BY count(*) DESC, taxdelinquencyflag LIMIT 1) AS top,
       (SELECT count(*) FROM parcel_properties WHERE taxdelinquencyflag IS NOT NULL GROUP BY taxdelinquencyflag ORDER BY count(*) DESC, taxdelinquencyflag LIMIT 1) AS top_count
FROM parcel_properties
UNION ALL SELECT 43 AS position, 'taxdelinquencyyear' AS "column", 'double' AS type, count(*) AS rows, count(taxdelinquencyyear) AS non_null,
       avg(taxdelinquencyyear) AS mean, stddev_samp(taxdelinquencyyear) AS std, CAST(min(taxdelinquencyyear) AS DOUBLE) AS min, quantile_cont(taxdelinquencyyear, 0.25) AS q25,
       quantile_cont(taxdelinquencyyear, 0.5) AS q50, quantile_cont(taxdelinquencyyear, 0.75) AS q75, CAST(max(taxdelinquencyyear) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
UNION ALL SELECT 44 AS position, 'censustractandblock' AS "column", 'double' AS type, count(*) AS rows, count(censustractandblock) AS non_null,
       avg(censustractandblock) AS mean, stddev_samp(censustractandblock) AS std, CAST(min(censustractandblock) AS DOUBLE) AS min, quantile_cont(censustractandblock, 0.25) AS q25,
       quantile_cont(censustractandblock, 0.5) AS q50, quantile_cont(censustractandblock, 0.75) AS q75, CAST(max(censustractandblock) AS DOUBLE) AS max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM parcel_properties
)
