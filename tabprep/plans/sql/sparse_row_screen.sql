SELECT parcelid, CAST(parcelid IS NOT NULL AS BIGINT) + CAST(id IS NOT NULL AS BIGINT) + CAST(airconditioningtypeid IS NOT NULL AS BIGINT) + CAST(architecturalstyletypeid IS NOT NULL AS BIGINT) + CAST(basementsqft IS NOT NULL AS BIGINT) + CAST(bathroomcnt IS NOT NULL AS BIGINT) + CAST(bedroomcnt IS NOT NULL AS BIGINT) + CAST(buildingclasstypeid IS NOT NULL AS BIGINT) + CAST(buildingqualitytypeid IS NOT NULL AS BIGINT) + CAST(calculatedbathnbr IS NOT NULL AS BIGINT) + CAST(calculatedfinishedsquarefeet IS NOT NULL AS BIGINT) + CAST(finishedsquarefeet12 IS NOT NULL AS BIGINT) + CAST(fips IS NOT NULL AS BIGINT) + CAST(fireplacecnt IS NOT NULL AS BIGINT) + CAST(fullbathcnt IS NOT NULL AS BIGINT) + CAST(garagecarcnt IS NOT NULL AS BIGINT) + CAST(heatingorsystemtypeid IS NOT NULL AS BIGINT) + CAST(latitude IS NOT NULL AS BIGINT) + CAST(longitude IS NOT NULL AS BIGINT) + CAST(lotsizesquarefeet IS NOT NULL AS BIGINT) + CAST(numberofstories IS NOT NULL AS BIGINT) + CAST(poolcnt IS NOT NULL AS BIGINT) + CAST(propertycountylandusecode IS NOT NULL AS BIGINT) + CAST(propertylandusetypeid IS NOT NULL AS BIGINT) + CAST(propertyzoningdesc IS NOT NULL AS BIGINT) + CAST(rawcensustractandblock IS NOT NULL AS BIGINT) + CAST(regionidcity IS NOT NULL AS BIGINT) + CAST(regionidcounty IS NOT NULL AS BIGINT) + CAST(regionidzip IS NOT NULL AS BIGINT) + CAST(roomcnt IS NOT NULL AS BIGINT) + CAST(storytypeid IS NOT NULL AS BIGINT) + CAST(threequarterbathnbr IS NOT NULL AS BIGINT) + CAST(typeconstructiontypeid IS NOT NULL AS BIGINT) + CAST(unitcnt IS NOT NULL AS BIGINT) + CAST(yardbuildingsqft17 IS NOT NULL AS BIGINT) + CAST(yearbuilt IS NOT NULL AS BIGINT) + CAST(structuretaxvaluedollarcnt IS NOT NULL AS BIGINT) + CAST(taxvaluedollarcnt IS NOT NULL AS BIGINT) + CAST(assessmentyear IS NOT NULL AS BIGINT) + CAST(landtaxvaluedollarcnt IS NOT NULL AS BIGINT) + CAST(taxamount IS NOT NULL AS BIGINT) + CAST(taxdelinquencyflag IS NOT NULL AS BIGINT) + CAST(taxdelinquencyyear IS NOT NULL AS BIGINT) + CAST(censustractandblock IS NOT NULL AS BIGINT) AS non_null, (CAST(parcelid IS NOT NULL AS BIGINT) + CAST(id IS NOT NULL AS BIGINT) + CAST(airconditioningtypeid IS NOT NULL AS BIGINT) + CAST(architecturalstyletypeid IS NOT NULL AS BIGINT) + CAST(basementsqft IS NOT NULL AS BIGINT) + CAST(bathroomcnt IS NOT NULL AS BIGINT) + CAST(bedroomcnt IS NOT NULL AS BIGINT) + CAST(buildingclasstypeid IS NOT NULL AS BIGINT) + CAST(buildingqualitytypeid IS NOT NULL AS BIGINT) + CAST(calculatedbathnbr IS NOT NULL AS BIGINT) + CAST(calculatedfinishedsquarefeet IS NOT NULL AS BIGINT) + CAST(finishedsquarefeet12 IS NOT NULL AS BIGINT) + CAST(fips IS NOT NULL AS BIGINT) + CAST(fireplacecnt IS NOT NULL AS BIGINT) + CAST(fullbathcnt IS NOT NULL AS BIGINT) + CAST(garagecarcnt IS NOT NULL AS BIGINT) + CAST(heatingorsystemtypeid IS NOT NULL AS BIGINT) + CAST(latitude IS NOT NULL AS BIGINT) + CAST(longitude IS NOT NULL AS BIGINT) + CAST(lotsizesquarefeet IS NOT NULL AS BIGINT) + CAST(numberofstories IS NOT NULL AS BIGINT) + CAST(poolcnt IS NOT NULL AS BIGINT) + CAST(propertycountylandusecode IS NOT NULL AS BIGINT) + CAST(propertylandusetypeid IS NOT NULL AS BIGINT) + CAST(propertyzoningdesc IS NOT NULL AS BIGINT) + CAST(rawcensustractandblock IS NOT NULL AS BIGINT) + CAST(regionidcity IS NOT NULL AS BIGINT) + CAST(regionidcounty IS NOT NULL AS BIGINT) + CAST(regionidzip IS NOT NULL AS BIGINT) + CAST(roomcnt IS NOT NULL AS BIGINT) + CAST(storytypeid IS NOT NULL AS BIGINT) + CAST(threequarterbathnbr IS NOT NULL AS BIGINT) + CAST(typeconstructiontypeid IS NOT NULL AS BIGINT) + CAST(unitcnt IS NOT NULL AS BIGINT) + CAST(yardbuildingsqft17 IS NOT NULL AS BIGINT) + CAST(yearbuilt IS NOT NULL AS BIGINT) + CAST(structuretaxvaluedollarcnt IS NOT NULL AS BIGINT) + CAST(taxvaluedollarcnt IS NOT NULL AS BIGINT) + CAST(assessmentyear IS NOT NULL AS BIGINT) + CAST(landtaxvaluedollarcnt IS NOT NULL AS BIGINT) + CAST(taxamount IS NOT NULL AS BIGINT) + CAST(taxdelinquencyflag IS NOT NULL AS BIGINT) + CAST(taxdelinquencyyear IS NOT NULL AS BIGINT) + CAST(censustractandblock IS NOT NULL AS BIGINT)) >= 22 AS kept FROM parcel_properties
