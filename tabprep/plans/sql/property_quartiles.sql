SELECT * FROM (
SELECT 'parcelid' AS "column", quantile_cont(parcelid, 0.25) AS q25, quantile_cont(parcelid, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'id' AS "column", quantile_cont(id, 0.25) AS q25, quantile_cont(id, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'airconditioningtypeid' AS "column", quantile_cont(airconditioningtypeid, 0.25) AS q25, quantile_cont(airconditioningtypeid, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'architecturalstyletypeid' AS "column", quantile_cont(architecturalstyletypeid, 0.25) AS q25, quantile_cont(architecturalstyletypeid, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'basementsqft' AS "column", quantile_cont(basementsqft, 0.25) AS q25, quantile_cont(basementsqft, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'bathroomcnt' AS "column", quantile_cont(bathroomcnt, 0.25) AS q25, quantile_cont(bathroomcnt, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'bedroomcnt' AS "column", quantile_cont(bedroomcnt, 0.25) AS q25, quantile_cont(bedroomcnt, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'buildingclasstypeid' AS "column", quantile_cont(buildingclasstypeid, 0.25) AS q25, quantile_cont(buildingclasstypeid, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'buildingqualitytypeid' AS "column", quantile_cont(buildingqualitytypeid, 0.25) AS q25, quantile_cont(buildingqualitytypeid, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'calculatedbathnbr' AS "column", quantile_cont(calculatedbathnbr, 0.25) AS q25, quantile_cont(calculatedbathnbr, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'calculatedfinishedsquarefeet' AS "column", quantile_cont(calculatedfinishedsquarefeet, 0.25) AS q25, quantile_cont(calculatedfinishedsquarefeet, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'finishedsquarefeet12' AS "column", quantile_cont(finishedsquarefeet12, 0.25) AS q25, quantile_cont(finishedsquarefeet12, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'fips' AS "column", quantile_cont(fips, 0.25) AS q25, quantile_cont(fips, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'fireplacecnt' AS "column", quantile_cont(fireplacecnt, 0.25) AS q25, quantile_cont(fireplacecnt, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'fullbathcnt' AS "column", quantile_cont(fullbathcnt, 0.25) AS q25, quantile_cont(fullbathcnt, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'garagecarcnt' AS "column", quantile_cont(garagecarcnt, 0.25) AS q25, quantile_cont(garagecarcnt, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'heatingorsystemtypeid' AS "column", quantile_cont(heatingorsystemtypeid, 0.25) AS q25, quantile_cont(heatingorsystemtypeid, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'latitude' AS "column", quantile_cont(latitude, 0.25) AS q25, quantile_cont(latitude, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'longitude' AS "column", quantile_cont(longitude, 0.25) AS q25, quantile_cont(longitude, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'lotsizesquarefeet' AS "column", quantile_cont(lotsizesquarefeet, 0.25) AS q25, quantile_cont(lotsizesquarefeet, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'numberofstories' AS "column", quantile_cont(numberofstories, 0.25) AS q25, quantile_cont(numberofstories, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'poolcnt' AS "column", quantile_cont(poolcnt, 0.25) AS q25, quantile_cont(poolcnt, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'propertylandusetypeid' AS "column", quantile_cont(propertylandusetypeid, 0.25) AS q25, quantile_cont(propertylandusetypeid, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'rawcensustractandblock' AS "column", quantile_cont(rawcensustractandblock, 0.25) AS q25, quantile_cont(rawcensustractandblock, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'regionidcity' AS "column", quantile_cont(regionidcity, 0.25) AS q25, quantile_cont(regionidcity, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'regionidcounty' AS "column", quantile_cont(regionidcounty, 0.25) AS q25, quantile_cont(regionidcounty, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'regionidzip' AS "column", quantile_cont(regionidzip, 0.25) AS q25, quantile_cont(regionidzip, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'roomcnt' AS "column", quantile_cont(roomcnt, 0.25) AS q25, quantile_cont(roomcnt, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'storytypeid' AS "column", quantile_cont(storytypeid, 0.25) AS q25, quantile_cont(storytypeid, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'threequarterbathnbr' AS "column", quantile_cont(threequarterbathnbr, 0.25) AS q25, quantile_cont(threequarterbathnbr, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'typeconstructiontypeid' AS "column", quantile_cont(typeconstructiontypeid, 0.25) AS q25, quantile_cont(typeconstructiontypeid, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'unitcnt' AS "column", quantile_cont(unitcnt, 0.25) AS q25, quantile_cont(unitcnt, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'yardbuildingsqft17' AS "column", quantile_cont(yardbuildingsqft17, 0.25) AS q25, quantile_cont(yardbuildingsqft17, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'yearbuilt' AS "column", quantile_cont(yearbuilt, 0.25) AS q25, quantile_cont(yearbuilt, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'structuretaxvaluedollarcnt' AS "column", quantile_cont(structuretaxvaluedollarcnt, 0.25) AS q25, quantile_cont(structuretaxvaluedollarcnt, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'taxvaluedollarcnt' AS "column", quantile_cont(taxvaluedollarcnt, 0.25) AS q25, quantile_cont(taxvaluedollarcnt, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'assessmentyear' AS "column", quantile_cont(assessmentyear, 0.25) AS q25, quantile_cont(assessmentyear, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'landtaxvaluedollarcnt' AS "column", quantile_cont(landtaxvaluedollarcnt, 0.25) AS q25, quantile_cont(landtaxvaluedollarcnt, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'taxamount' AS "column", quantile_cont(taxamount, 0.25) AS q25, quantile_cont(taxamount, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'taxdelinquencyyear' AS "column", quantile_cont(taxdelinquencyyear, 0.25) AS q25, quantile_cont(taxdelinquencyyear, 0.75) AS q75 FROM parcel_properties
UNION ALL SELECT 'censustractandblock' AS "column", quantile_cont(censustractandblock, 0.25) AS q25, quantile_cont(censustractandblock, 0.75) AS q75 FROM parcel_properties
) WHERE q25 IS NOT NULL
