SELECT p.parcelid, p.propertylandusetypeid, lu.propertylandusedesc
FROM parcel_properties p
JOIN propertylandusetype lu ON lu.propertylandusetypeid = p.propertylandusetypeid
WHERE lu.propertylandusedesc IN ('Single Family Residential', 'Mobile Home', 'Townhouse', 'Cluster Home', 'Condominium', 'Cooperative', 'Row House', 'Bungalow', 'Manufactured, Modular, Prefabricated Homes', 'Inferred Single Family Residential')
