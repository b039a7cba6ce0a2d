SELECT parcelid, fips, coalesce(fips = 6037, false) AS "LA",
       coalesce(fips = 6059, false) AS "Orange", coalesce(fips = 6111, false) AS "Ventura"
FROM parcel_properties
