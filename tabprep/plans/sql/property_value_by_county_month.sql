WITH latest AS (
    SELECT parcelid, max(transactiondate) AS transactiondate FROM parcel_predictions
    GROUP BY parcelid HAVING max(transactiondate) <= DATE '2017-12-31'
),
rows AS (
    SELECT CASE p.fips WHEN 6037 THEN 'LA' WHEN 6059 THEN 'OC' WHEN 6111 THEN 'VC' END AS county,
           CAST(date_trunc('month', s.transactiondate) AS DATE) AS month, p.structuretaxvaluedollarcnt AS value
    FROM parcel_predictions s JOIN latest USING (parcelid, transactiondate) JOIN parcel_properties p USING (parcelid)
    JOIN propertylandusetype u USING (propertylandusetypeid)
    WHERE u.propertylandusedesc IN ('Single Family Residential', 'Mobile Home', 'Townhouse', 'Cluster Home', 'Condominium', 'Cooperative', 'Row House', 'Bungalow', 'Manufactured, Modular, Prefabricated Homes', 'Inferred Single Family Residential')
)
SELECT county, month, count(*) AS sales, quantile_cont(value, 0.5) AS median_value
FROM rows WHERE county IS NOT NULL GROUP BY county, month
