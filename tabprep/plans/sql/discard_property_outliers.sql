WITH q0 AS (
    SELECT quantile_cont(bedroomcnt, 0.25) AS lo, quantile_cont(bedroomcnt, 0.75) AS hi FROM parcel_properties
),
f0 AS (
    SELECT t.* FROM parcel_properties t, q0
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
    SELECT quantile_cont(structuretaxvaluedollarcnt, 0.25) AS lo, quantile_cont(structuretaxvaluedollarcnt, 0.75) AS hi FROM f2
),
f3 AS (
    SELECT t.* FROM f2 t, q3
    WHERE t.structuretaxvaluedollarcnt > q3.lo - 1.5 * (q3.hi - q3.lo) AND t.structuretaxvaluedollarcnt < q3.hi + 1.5 * (q3.hi - q3.lo)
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
)
SELECT parcelid FROM f5
