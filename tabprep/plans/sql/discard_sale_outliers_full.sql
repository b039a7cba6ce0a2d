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
q0 AS (
    SELECT quantile_cont(bedroomcnt, 0.25) AS lo, quantile_cont(bedroomcnt, 0.75) AS hi FROM acquired
),
f0 AS (
    SELECT t.* FROM acquired t, q0
    WHERE t.bedroomcnt > q0.lo - 1.5 * (q0.hi - q0.lo) AND t.bedroomcnt < q0.hi + 1.5 * (q0.hi - q0.lo)
),
q1 AS (
    SELECT quantile_cont(bathroomcnt, 0.25) AS lo, quantile_cont(bathroomcnt, 0.75) AS hi FROM f0
),
f1 AS (
    SELECT t.* FROM f0 t, q1
    WHERE t.bathroomcnt > q1.lo - 1.5 * (q1.hi - q1.lo) AND t.bathroomcnt < q1.hi + 1.5 * (q1.hi - q1.lo)
),
q2 AS (
    SELECT quantile_cont(calculatedfinishedsquarefeet, 0.25) AS lo, quantile_cont(calculatedfinishedsquarefeet, 0.75) AS hi FROM f1
),
f2 AS (
    SELECT t.* FROM f1 t, q2
    WHERE t.calculatedfinishedsquarefeet > q2.lo - 1.5 * (q2.hi - q2.lo) AND t.calculatedfinishedsquarefeet < q2.hi + 1.5 * (q2.hi - q2.lo)
),
q3 AS (
    SELECT quantile_cont(taxvaluedollarcnt, 0.25) AS lo, quantile_cont(taxvaluedollarcnt, 0.75) AS hi FROM f2
),
f3 AS (
    SELECT t.* FROM f2 t, q3
    WHERE t.taxvaluedollarcnt > q3.lo - 1.5 * (q3.hi - q3.lo) AND t.taxvaluedollarcnt < q3.hi + 1.5 * (q3.hi - q3.lo)
),
q4 AS (
    SELECT quantile_cont(taxamount, 0.25) AS lo, quantile_cont(taxamount, 0.75) AS hi FROM f3
),
f4 AS (
    SELECT t.* FROM f3 t, q4
    WHERE t.taxamount > q4.lo - 1.5 * (q4.hi - q4.lo) AND t.taxamount < q4.hi + 1.5 * (q4.hi - q4.lo)
),
q5 AS (
    SELECT quantile_cont(lotsizesquarefeet, 0.25) AS lo, quantile_cont(lotsizesquarefeet, 0.75) AS hi FROM f4
),
f5 AS (
    SELECT t.* FROM f4 t, q5
    WHERE t.lotsizesquarefeet > q5.lo - 1.5 * (q5.hi - q5.lo) AND t.lotsizesquarefeet < q5.hi + 1.5 * (q5.hi - q5.lo)
),
q6 AS (
    SELECT quantile_cont(logerror, 0.25) AS lo, quantile_cont(logerror, 0.75) AS hi FROM f5
),
f6 AS (
    SELECT t.* FROM f5 t, q6
    WHERE t.logerror > q6.lo - 1.5 * (q6.hi - q6.lo) AND t.logerror < q6.hi + 1.5 * (q6.hi - q6.lo)
)
SELECT sale_id FROM f6
