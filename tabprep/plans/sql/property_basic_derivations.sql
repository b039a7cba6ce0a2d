SELECT parcelid, CASE fips WHEN 6037 THEN 'LA' WHEN 6059 THEN 'OC' WHEN 6111 THEN 'VC' END AS county,
       latitude / 1000000.0 AS latitude, longitude / 1000000.0 AS longitude,
       rawcensustractandblock / 1000000.0 AS census_tract, bedroomcnt + bathroomcnt AS bed_and_bath,
       CASE WHEN yearbuilt > 1878 AND yearbuilt <= 1909 THEN 1900 WHEN yearbuilt > 1909 AND yearbuilt <= 2019 THEN CAST(ceil((yearbuilt - 1909) / 10.0) AS BIGINT) * 10 + 1900 END AS year_built_binned,
       coalesce(yearbuilt > 1945, false) AS pw_build,
       CAST(coalesce(yearbuilt > 1945, false) AS INTEGER) AS pw_build_encoded
FROM parcel_properties
