SELECT * FROM parcel_properties ORDER BY parcelid LIMIT 5
