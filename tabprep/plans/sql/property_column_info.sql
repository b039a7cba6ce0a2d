SELECT CAST(1 AS INTEGER) AS position, 'parcelid' AS "column", 'bigint' AS type, count(parcelid) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(2 AS INTEGER) AS position, 'id' AS "column", 'bigint' AS type, count(id) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(3 AS INTEGER) AS position, 'airconditioningtypeid' AS "column", 'bigint' AS type, count(airconditioningtypeid) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(4 AS INTEGER) AS position, 'architecturalstyletypeid' AS "column", 'bigint' AS type, count(architecturalstyletypeid) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(5 AS INTEGER) AS position, 'basementsqft' AS "column", 'double' AS type, count(basementsqft) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(6 AS INTEGER) AS position, 'bathroomcnt' AS "column", 'double' AS type, count(bathroomcnt) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(7 AS INTEGER) AS position, 'bedroomcnt' AS "column", 'double' AS type, count(bedroomcnt) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(8 AS INTEGER) AS position, 'buildingclasstypeid' AS "column", 'bigint' AS type, count(buildingclasstypeid) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(9 AS INTEGER) AS position, 'buildingqualitytypeid' AS "column", 'double' AS type, count(buildingqualitytypeid) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(10 AS INTEGER) AS position, 'calculatedbathnbr' AS "column", 'double' AS type, count(calculatedbathnbr) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(11 AS INTEGER) AS position, 'calculatedfinishedsquarefeet' AS "column", 'double' AS type, count(calculatedfinishedsquarefeet) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(12 AS INTEGER) AS position, 'finishedsquarefeet12' AS "column", 'double' AS type, count(finishedsquarefeet12) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(13 AS INTEGER) AS position, 'fips' AS "column", 'double' AS type, count(fips) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(14 AS INTEGER) AS position, 'fireplacecnt' AS "column", 'double' AS type, count(fireplacecnt) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(15 AS INTEGER) AS position, 'fullbathcnt' AS "column", 'double' AS type, count(fullbathcnt) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(16 AS INTEGER) AS position, 'garagecarcnt' AS "column", 'double' AS type, count(garagecarcnt) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(17 AS INTEGER) AS position, 'heatingorsystemtypeid' AS "column", 'bigint' AS type, count(heatingorsystemtypeid) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(18 AS INTEGER) AS position, 'latitude' AS "column", 'double' AS type, count(latitude) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(19 AS INTEGER) AS position, 'longitude' AS "column", 'double' AS type, count(longitude) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(20 AS INTEGER) AS position, 'lotsizesquarefeet' AS "column", 'double' AS type, count(lotsizesquarefeet) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(21 AS INTEGER) AS position, 'numberofstories' AS "column", 'double' AS type, count(numberofstories) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(22 AS INTEGER) AS position, 'poolcnt' AS "column", 'double' AS type, count(poolcnt) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(23 AS INTEGER) AS position, 'propertycountylandusecode' AS "column", 'string' AS type, count(propertycountylandusecode) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(24 AS INTEGER) AS position, 'propertylandusetypeid' AS "column", 'bigint' AS type, count(propertylandusetypeid) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(25 AS INTEGER) AS position, 'propertyzoningdesc' AS "column", 'string' AS type, count(propertyzoningdesc) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(26 AS INTEGER) AS position, 'rawcensustractandblock' AS "column", 'double' AS type, count(rawcensustractandblock) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(27 AS INTEGER) AS position, 'regionidcity' AS "column", 'double' AS type, count(regionidcity) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(28 AS INTEGER) AS position, 'regionidcounty' AS "column", 'double' AS type, count(regionidcounty) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(29 AS INTEGER) AS position, 'regionidzip' AS "column", 'double' AS type, count(regionidzip) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(30 AS INTEGER) AS position, 'roomcnt' AS "column", 'double' AS type, count(roomcnt) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(31 AS INTEGER) AS position, 'storytypeid' AS "column", 'bigint' AS type, count(storytypeid) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(32 AS INTEGER) AS position, 'threequarterbathnbr' AS "column", 'double' AS type, count(threequarterbathnbr) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(33 AS INTEGER) AS position, 'typeconstructiontypeid' AS "column", 'bigint' AS type, count(typeconstructiontypeid) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(34 AS INTEGER) AS position, 'unitcnt' AS "column", 'double' AS type, count(unitcnt) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(35 AS INTEGER) AS position, 'yardbuildingsqft17' AS "column", 'double' AS type, count(yardbuildingsqft17) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(36 AS INTEGER) AS position, 'yearbuilt' AS "column", 'double' AS type, count(yearbuilt) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(37 AS INTEGER) AS position, 'structuretaxvaluedollarcnt' AS "column", 'double' AS type, count(structuretaxvaluedollarcnt) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(38 AS INTEGER) AS position, 'taxvaluedollarcnt' AS "column", 'double' AS type, count(taxvaluedollarcnt) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(39 AS INTEGER) AS position, 'assessmentyear' AS "column", 'double' AS type, count(assessmentyear) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(40 AS INTEGER) AS position, 'landtaxvaluedollarcnt' AS "column", 'double' AS type, count(landtaxvaluedollarcnt) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(41 AS INTEGER) AS position, 'taxamount' AS "column", 'double' AS type, count(taxamount) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(42 AS INTEGER) AS position, 'taxdelinquencyflag' AS "column", 'string' AS type, count(taxdelinquencyflag) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(43 AS INTEGER) AS position, 'taxdelinquencyyear' AS "column", 'double' AS type, count(taxdelinquencyyear) AS non_null FROM parcel_properties
UNION ALL SELECT CAST(44 AS INTEGER) AS position, 'censustractandblock' AS "column", 'double' AS type, count(censustractandblock) AS non_null FROM parcel_properties
