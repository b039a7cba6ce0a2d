SELECT parcelid, coalesce(fips = 6059, false) AS county_OC, coalesce(fips = 6111, false) AS county_VC
FROM parcel_properties
