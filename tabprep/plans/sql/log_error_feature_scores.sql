WITH acquired AS (
    SELECT p.*, s.id AS sale_id, s.logerror, s.transactiondate, l.max_transactiondate,
           ac.airconditioningdesc, ar.architecturalstyledesc, bc.buildingclassdesc,
           he.heatingorsystemdesc, st.storydesc, tc.typeconstructiondesc, lu.propertylandusedesc
    FROM parcel_properties p
    JOIN (SELECT parcelid, max(transactiondate) AS max_transactiondate
          FROM parcel_predictions WHERE transactiondate IS NOT NULL GROUP BY parcelid) l
      ON l.parcelid = p.parcelid
    JOIN parcel_predictions s
      ON s.parcelid = l.parcelid AND s.transactiondate = l.max_transactiondate
    JOIN propertylandusetype lu ON lu.propertylandusetypeid = p.propertylandusetypeid
    LEFT JOIN airconditioningtype ac ON ac.airconditioningtypeid = p.airconditioningtypeid
    LEFT JOIN architecturalstyletype ar ON ar.architecturalstyletypeid = p.architecturalstyletypeid
    LEFT JOIN buildingclasstype bc ON bc.buildingclasstypeid = p.buildingclasstypeid
    LEFT JOIN heatingorsystemtype he ON he.heatingorsystemtypeid = p.heatingorsystemtypeid
    LEFT JOIN storytype st ON st.storytypeid = p.storytypeid
    LEFT JOIN typeconstructiontype tc ON tc.typeconstructiontypeid = p.typeconstructiontypeid
    WHERE lu.propertylandusedesc IN ('Single Family Residential', 'Mobile Home', 'Townhouse', 'Cluster Home', 'Condominium', 'Cooperative', 'Row House', 'Bungalow', 'Manufactured, Modular, Prefabricated Homes', 'Inferred Single Family Residential')
      AND l.max_transactiondate <= DATE '2017-12-31'
),
complete AS (SELECT * FROM acquired WHERE yearbuilt IS NOT NULL AND calculatedfinishedsquarefeet IS NOT NULL AND bedroomcnt IS NOT NULL AND bathroomcnt IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND logerror IS NOT NULL),
m AS (SELECT 'year_built' AS feature, 1 AS position, count(*) AS n, regr_sxx(logerror, yearbuilt) AS sxx, regr_syy(logerror, yearbuilt) AS syy, regr_sxy(logerror, yearbuilt) AS sxy FROM complete
UNION ALL SELECT 'area' AS feature, 2 AS position, count(*) AS n, regr_sxx(logerror, calculatedfinishedsquarefeet) AS sxx, regr_syy(logerror, calculatedfinishedsquarefeet) AS syy, regr_sxy(logerror, calculatedfinishedsquarefeet) AS sxy FROM complete
UNION ALL SELECT 'bedrooms' AS feature, 3 AS position, count(*) AS n, regr_sxx(logerror, bedroomcnt) AS sxx, regr_syy(logerror, bedroomcnt) AS syy, regr_sxy(logerror, bedroomcnt) AS sxy FROM complete
UNION ALL SELECT 'bathrooms' AS feature, 4 AS position, count(*) AS n, regr_sxx(logerror, bathroomcnt) AS sxx, regr_syy(logerror, bathroomcnt) AS syy, regr_sxy(logerror, bathroomcnt) AS sxy FROM complete
UNION ALL SELECT 'latitude' AS feature, 5 AS position, count(*) AS n, regr_sxx(logerror, latitude) AS sxx, regr_syy(logerror, latitude) AS syy, regr_sxy(logerror, latitude) AS sxy FROM complete
UNION ALL SELECT 'longitude' AS feature, 6 AS position, count(*) AS n, regr_sxx(logerror, longitude) AS sxx, regr_syy(logerror, longitude) AS syy, regr_sxy(logerror, longitude) AS sxy FROM complete),
s AS (SELECT feature, position,
             CASE WHEN sxx = 0 OR syy = 0 OR n < 3 THEN 0.0
                  WHEN sxy * sxy / (sxx * syy) >= 1 THEN 'inf'::DOUBLE
                  ELSE (sxy * sxy / (sxx * syy)) / (1 - sxy * sxy / (sxx * syy)) * (n - 2) END AS f_score
      FROM m)
SELECT feature, CAST(position AS INTEGER) AS position, f_score,
       row_number() OVER (ORDER BY f_score DESC, position) <= 3 AS selected
FROM s
