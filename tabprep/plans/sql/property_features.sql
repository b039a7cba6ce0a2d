WITH f AS (
    SELECT parcelid, calculatedfinishedsquarefeet,
           2017 - yearbuilt AS age,
           CASE WHEN taxvaluedollarcnt = 0 THEN CASE WHEN taxamount > 0 THEN 'inf'::DOUBLE WHEN taxamount < 0 THEN '-inf'::DOUBLE END ELSE taxamount / taxvaluedollarcnt * 100 END AS tax_rate,
           lotsizesquarefeet / 43560 AS acres,
           CASE WHEN calculatedfinishedsquarefeet = 0 THEN CASE WHEN structuretaxvaluedollarcnt > 0 THEN 'inf'::DOUBLE WHEN structuretaxvaluedollarcnt < 0 THEN '-inf'::DOUBLE END ELSE structuretaxvaluedollarcnt / calculatedfinishedsquarefeet END AS structure_dollar_per_sqft,
           CASE WHEN lotsizesquarefeet = 0 THEN CASE WHEN landtaxvaluedollarcnt > 0 THEN 'inf'::DOUBLE WHEN landtaxvaluedollarcnt < 0 THEN '-inf'::DOUBLE END ELSE landtaxvaluedollarcnt / lotsizesquarefeet END AS land_dollar_per_sqft,
           CASE WHEN bedroomcnt = 0 THEN CASE WHEN bathroomcnt > 0 THEN 'inf'::DOUBLE WHEN bathroomcnt < 0 THEN '-inf'::DOUBLE END ELSE bathroomcnt / bedroomcnt END AS bath_bed_ratio,
           CASE WHEN regionidcity = 12447 THEN 1 ELSE 0 END AS cola
    FROM parcel_properties)
SELECT parcelid, age, CAST(CASE WHEN age > 0 AND age <= 5 THEN 0 WHEN age > 5 AND age <= 10 THEN 0.066 WHEN age > 10 AND age <= 20 THEN 0.133 WHEN age > 20 AND age <= 30 THEN 0.2 WHEN age > 30 AND age <= 40 THEN 0.266 WHEN age > 40 AND age <= 50 THEN 0.333 WHEN age > 50 AND age <= 60 THEN 0.4 WHEN age > 60 AND age <= 70 THEN 0.466 WHEN age > 70 AND age <= 80 THEN 0.533 WHEN age > 80 AND age <= 90 THEN 0.6 WHEN age > 90 AND age <= 100 THEN 0.666 WHEN age > 100 AND age <= 110 THEN 0.733 WHEN age > 110 AND age <= 120 THEN 0.8 WHEN age > 120 AND age <= 130 THEN 0.866 WHEN age > 130 AND age <= 140 THEN 0.933 END AS DOUBLE) AS age_bin, tax_rate, acres,
       CAST(CASE WHEN acres > 0 AND acres <= 0.1 THEN 0 WHEN acres > 0.1 AND acres <= 0.15 THEN 0.1 WHEN acres > 0.15 AND acres <= 0.25 THEN 0.2 WHEN acres > 0.25 AND acres <= 0.5 THEN 0.3 WHEN acres > 0.5 AND acres <= 1 THEN 0.4 WHEN acres > 1 AND acres <= 5 THEN 0.5 WHEN acres > 5 AND acres <= 10 THEN 0.6 WHEN acres > 10 AND acres <= 20 THEN 0.7 WHEN acres > 20 AND acres <= 50 THEN 0.8 WHEN acres > 50 AND acres <= 200 THEN 0.9 END AS DOUBLE) AS acres_bin,
       CAST(CASE WHEN calculatedfinishedsquarefeet > 0 AND calculatedfinishedsquarefeet <= 800 THEN 0 WHEN calculatedfinishedsquarefeet > 800 AND calculatedfinishedsquarefeet <= 1000 THEN 0.1 WHEN calculatedfinishedsquarefeet > 1000 AND calculatedfinishedsquarefeet <= 1250 THEN 0.2 WHEN calculatedfinishedsquarefeet > 1250 AND calculatedfinishedsquarefeet <= 1500 THEN 0.3 WHEN calculatedfinishedsquarefeet > 1500 AND calculatedfinishedsquarefeet <= 2000 THEN 0.4 WHEN calculatedfinishedsquarefeet > 2000 AND calculatedfinishedsquarefeet <= 2500 THEN 0.5 WHEN calculatedfinishedsquarefeet > 2500 AND calculatedfinishedsquarefeet <= 3000 THEN 0.6 WHEN calculatedfinishedsquarefeet > 3000 AND calculatedfinishedsquarefeet <= 4000 THEN 0.7 WHEN calculatedfinishedsquarefeet > 4000 AND calculatedfinishedsquarefeet <= 7000 THEN 0.8 WHEN calculatedfinishedsquarefeet > 7000 AND calculatedfinishedsquarefeet <= 12000 THEN 0.9 END AS DOUBLE) AS sqft_bin,
       structure_dollar_per_sqft,
       CAST(CASE WHEN structure_dollar_per_sqft > 0 AND structure_dollar_per_sqft <= 25 THEN 0 WHEN structure_dollar_per_sqft > 25 AND structure_dollar_per_sqft <= 50 THEN 0.1 WHEN structure_dollar_per_sqft > 50 AND structure_dollar_per_sqft <= 75 THEN 0.2 WHEN structure_dollar_per_sqft > 75 AND structure_dollar_per_sqft <= 100 THEN 0.3 WHEN structure_dollar_per_sqft > 100 AND structure_dollar_per_sqft <= 150 THEN 0.4 WHEN structure_dollar_per_sqft > 150 AND structure_dollar_per_sqft <= 200 THEN 0.5 WHEN structure_dollar_per_sqft > 200 AND structure_dollar_per_sqft <= 300 THEN 0.6 WHEN structure_dollar_per_sqft > 300 AND structure_dollar_per_sqft <= 500 THEN 0.7 WHEN structure_dollar_per_sqft > 500 AND structure_dollar_per_sqft <= 1000 THEN 0.8 WHEN structure_dollar_per_sqft > 1000 AND structure_dollar_per_sqft <= 1500 THEN 0.9 END AS DOUBLE) AS structure_dollar_sqft_bin,
       land_dollar_per_sqft,
       CAST(CASE WHEN land_dollar_per_sqft > 0 AND land_dollar_per_sqft <= 1 THEN 0 WHEN land_dollar_per_sqft > 1 AND land_dollar_per_sqft <= 5 THEN 0.1 WHEN land_dollar_per_sqft > 5 AND land_dollar_per_sqft <= 20 THEN 0.2 WHEN land_dollar_per_sqft > 20 AND land_dollar_per_sqft <= 50 THEN 0.3 WHEN land_dollar_per_sqft > 50 AND land_dollar_per_sqft <= 100 THEN 0.4 WHEN land_dollar_per_sqft > 100 AND land_dollar_per_sqft <= 250 THEN 0.5 WHEN land_dollar_per_sqft > 250 AND land_dollar_per_sqft <= 500 THEN 0.6 WHEN land_dollar_per_sqft > 500 AND land_dollar_per_sqft <= 1000 THEN 0.7 WHEN land_dollar_per_sqft > 1000 AND land_dollar_per_sqft <= 1500 THEN 0.8 WHEN land_dollar_per_sqft > 1500 AND land_dollar_per_sqft <= 2000 THEN 0.9 END AS DOUBLE) AS lot_dollar_sqft_bin,
       bath_bed_ratio, CAST(cola AS INTEGER) AS cola
FROM f
