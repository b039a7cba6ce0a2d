SELECT 'parcelid' AS "column", count(*) - count(parcelid) AS null_count, (count(*) - count(parcelid)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'id' AS "column", count(*) - count(id) AS null_count, (count(*) - count(id)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'airconditioningtypeid' AS "column", count(*) - count(airconditioningtypeid) AS null_count, (count(*) - count(airconditioningtypeid)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'architecturalstyletypeid' AS "column", count(*) - count(architecturalstyletypeid) AS null_count, (count(*) - count(architecturalstyletypeid)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'basementsqft' AS "column", count(*) - count(basementsqft) AS null_count, (count(*) - count(basementsqft)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'bathroomcnt' AS "column", count(*) - count(bathroomcnt) AS null_count, (count(*) - count(bathroomcnt)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'bedroomcnt' AS "column", count(*) - count(bedroomcnt) AS null_count, (count(*) - count(bedroomcnt)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'buildingclasstypeid' AS "column", count(*) - count(buildingclasstypeid) AS null_count, (count(*) - count(buildingclasstypeid)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'buildingqualitytypeid' AS "column", count(*) - count(buildingqualitytypeid) AS null_count, (count(*) - count(buildingqualitytypeid)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'calculatedbathnbr' AS "column", count(*) - count(calculatedbathnbr) AS null_count, (count(*) - count(calculatedbathnbr)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'calculatedfinishedsquarefeet' AS "column", count(*) - count(calculatedfinishedsquarefeet) AS null_count, (count(*) - count(calculatedfinishedsquarefeet)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'finishedsquarefeet12' AS "column", count(*) - count(finishedsquarefeet12) AS null_count, (count(*) - count(finishedsquarefeet12)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'fips' AS "column", count(*) - count(fips) AS null_count, (count(*) - count(fips)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'fireplacecnt' AS "column", count(*) - count(fireplacecnt) AS null_count, (count(*) - count(fireplacecnt)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'fullbathcnt' AS "column", count(*) - count(fullbathcnt) AS null_count, (count(*) - count(fullbathcnt)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'garagecarcnt' AS "column", count(*) - count(garagecarcnt) AS null_count, (count(*) - count(garagecarcnt)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'heatingorsystemtypeid' AS "column", count(*) - count(heatingorsystemtypeid) AS null_count, (count(*) - count(heatingorsystemtypeid)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'latitude' AS "column", count(*) - count(latitude) AS null_count, (count(*) - count(latitude)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'longitude' AS "column", count(*) - count(longitude) AS null_count, (count(*) - count(longitude)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'lotsizesquarefeet' AS "column", count(*) - count(lotsizesquarefeet) AS null_count, (count(*) - count(lotsizesquarefeet)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'numberofstories' AS "column", count(*) - count(numberofstories) AS null_count, (count(*) - count(numberofstories)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'poolcnt' AS "column", count(*) - count(poolcnt) AS null_count, (count(*) - count(poolcnt)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'propertycountylandusecode' AS "column", count(*) - count(propertycountylandusecode) AS null_count, (count(*) - count(propertycountylandusecode)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'propertylandusetypeid' AS "column", count(*) - count(propertylandusetypeid) AS null_count, (count(*) - count(propertylandusetypeid)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'propertyzoningdesc' AS "column", count(*) - count(propertyzoningdesc) AS null_count, (count(*) - count(propertyzoningdesc)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'rawcensustractandblock' AS "column", count(*) - count(rawcensustractandblock) AS null_count, (count(*) - count(rawcensustractandblock)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'regionidcity' AS "column", count(*) - count(regionidcity) AS null_count, (count(*) - count(regionidcity)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'regionidcounty' AS "column", count(*) - count(regionidcounty) AS null_count, (count(*) - count(regionidcounty)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'regionidzip' AS "column", count(*) - count(regionidzip) AS null_count, (count(*) - count(regionidzip)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'roomcnt' AS "column", count(*) - count(roomcnt) AS null_count, (count(*) - count(roomcnt)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'storytypeid' AS "column", count(*) - count(storytypeid) AS null_count, (count(*) - count(storytypeid)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'threequarterbathnbr' AS "column", count(*) - count(threequarterbathnbr) AS null_count, (count(*) - count(threequarterbathnbr)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'typeconstructiontypeid' AS "column", count(*) - count(typeconstructiontypeid) AS null_count, (count(*) - count(typeconstructiontypeid)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'unitcnt' AS "column", count(*) - count(unitcnt) AS null_count, (count(*) - count(unitcnt)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'yardbuildingsqft17' AS "column", count(*) - count(yardbuildingsqft17) AS null_count, (count(*) - count(yardbuildingsqft17)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'yearbuilt' AS "column", count(*) - count(yearbuilt) AS null_count, (count(*) - count(yearbuilt)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'structuretaxvaluedollarcnt' AS "column", count(*) - count(structuretaxvaluedollarcnt) AS null_count, (count(*) - count(structuretaxvaluedollarcnt)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'taxvaluedollarcnt' AS "column", count(*) - count(taxvaluedollarcnt) AS null_count, (count(*) - count(taxvaluedollarcnt)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'assessmentyear' AS "column", count(*) - count(assessmentyear) AS null_count, (count(*) - count(assessmentyear)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'landtaxvaluedollarcnt' AS "column", count(*) - count(landtaxvaluedollarcnt) AS null_count, (count(*) - count(landtaxvaluedollarcnt)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'taxamount' AS "column", count(*) - count(taxamount) AS null_count, (count(*) - count(taxamount)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'taxdelinquencyflag' AS "column", count(*) - count(taxdelinquencyflag) AS null_count, (count(*) - count(taxdelinquencyflag)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'taxdelinquencyyear' AS "column", count(*) - count(taxdelinquencyyear) AS null_count, (count(*) - count(taxdelinquencyyear)) / count(*) AS null_fraction FROM parcel_properties
UNION ALL SELECT 'censustractandblock' AS "column", count(*) - count(censustractandblock) AS null_count, (count(*) - count(censustractandblock)) / count(*) AS null_fraction FROM parcel_properties
