SELECT s.id AS sale_id, s.parcelid,
       CASE WHEN s.transactiondate IS NULL THEN 'no date'
            WHEN EXISTS (SELECT 1 FROM parcel_predictions o
                         WHERE o.parcelid = s.parcelid AND o.transactiondate > s.transactiondate) THEN 'superseded'
            WHEN s.parcelid NOT IN (SELECT parcelid FROM parcel_properties) THEN 'unknown parcel'
            WHEN s.parcelid NOT IN (
                SELECT p.parcelid FROM parcel_properties p JOIN propertylandusetype u USING (propertylandusetypeid)
                WHERE u.propertylandusedesc IN ('Single Family Residential', 'Mobile Home', 'Townhouse', 'Cluster Home', 'Condominium', 'Cooperative', 'Row House', 'Bungalow', 'Manufactured, Modular, Prefabricated Homes', 'Inferred Single Family Residential')) THEN 'other land use'
            WHEN s.transactiondate > DATE '2017-12-31' THEN 'after cutoff'
            ELSE 'acquired' END AS outcome
FROM parcel_predictions s
