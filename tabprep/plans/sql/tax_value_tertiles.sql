WITH v AS (SELECT parcelid, coalesce(structuretaxvaluedollarcnt, 0.0) AS tax_value FROM parcel_properties),
e AS (SELECT quantile_cont(tax_value, 1.0 / 3) AS e1, quantile_cont(tax_value, 2.0 / 3) AS e2 FROM v)
SELECT parcelid, tax_value,
       CASE WHEN tax_value <= e1 THEN 'Low' WHEN tax_value <= e2 THEN 'Med' ELSE 'High' END AS tax_value_binned,
       CAST(CASE WHEN tax_value <= e1 THEN 0 WHEN tax_value <= e2 THEN 1 ELSE 2 END AS INTEGER) AS tax_value_encoded
FROM v, e
