SELECT n_missing, n_missing / 44.0 AS percent_missing, count(*) AS rows
FROM (SELECT CAST(parcelid IS NULL AS BIGINT) + CAST(id IS NULL AS BIGINT) + CAST(airconditioningtypeid IS NULL AS BIGINT) + CAST(architecturalstyletypeid IS NULL AS BIGINT) + CAST(basementsqft IS NULL AS BIGINT) + CAST(bathroomcnt IS NULL AS BIGINT) + CAST(bedroomcnt IS NULL AS BIGINT) + CAST(buildingclasstypeid IS NULL AS BIGINT) + CAST(buildingqualitytypeid IS NULL AS BIGINT) + CAST(calculatedbathnbr IS NULL AS BIGINT) + CAST(calculatedfinishedsquarefeet IS NULL AS BIGINT) + CAST(finishedsquarefeet12 IS NULL AS BIGINT) + CAST(fips IS NULL AS BIGINT) + CAST(fireplacecnt IS NULL AS BIGINT) + CAST(fullbathcnt IS NULL AS BIGINT) + CAST(garagecarcnt IS NULL AS BIGINT) + CAST(heatingorsystemtypeid IS NULL AS BIGINT) + CAST(latitude IS NULL AS BIGINT) + CAST(longitude IS NULL AS BIGINT) + CAST(lotsizesquarefeet IS NULL AS BIGINT) + CAST(numberofstories IS NULL AS BIGINT) + CAST(poolcnt IS NULL AS BIGINT) + CAST(propertycountylandusecode IS NULL AS BIGINT) + CAST(propertylandusetypeid IS NULL AS BIGINT) + CAST(propertyzoningdesc IS NULL AS BIGINT) + CAST(rawcensustractandblock IS NULL AS BIGINT) + CAST(regionidcity IS NULL AS BIGINT) + CAST(regionidcounty IS NULL AS BIGINT) + CAST(regionidzip IS NULL AS BIGINT) + CAST(roomcnt IS NULL AS BIGINT) + CAST(storytypeid IS NULL AS BIGINT) + CAST(threequarterbathnbr IS NULL AS BIGINT) + CAST(typeconstructiontypeid IS NULL AS BIGINT) + CAST(unitcnt IS NULL AS BIGINT) + CAST(yardbuildingsqft17 IS NULL AS BIGINT) + CAST(yearbuilt IS NULL AS BIGINT) + CAST(structuretaxvaluedollarcnt IS NULL AS BIGINT) + CAST(taxvaluedollarcnt IS NULL AS BIGINT) + CAST(assessmentyear IS NULL AS BIGINT) + CAST(landtaxvaluedollarcnt IS NULL AS BIGINT) + CAST(taxamount IS NULL AS BIGINT) + CAST(taxdelinquencyflag IS NULL AS BIGINT) + CAST(taxdelinquencyyear IS NULL AS BIGINT) + CAST(censustractandblock IS NULL AS BIGINT) AS n_missing FROM parcel_properties) GROUP BY n_missing
