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
r AS (SELECT regionidzip AS zip_code, logerror FROM acquired
      WHERE regionidzip IS NOT NULL AND logerror IS NOT NULL),
z AS (SELECT zip_code, count(*) AS n, avg(logerror) AS m, sum(logerror) AS s,
             sum(logerror * logerror) AS q FROM r GROUP BY zip_code),
t AS (SELECT count(*) AS n, sum(logerror) AS s, sum(logerror * logerror) AS q FROM r),
x AS (SELECT z.zip_code, z.n, z.m, t.n - z.n AS nr,
             (t.s - z.s) / nullif(t.n - z.n, 0) AS mr,
             var_samp_z.v AS vz,
             ((t.q - z.q) - (t.s - z.s) * (t.s - z.s) / nullif(t.n - z.n, 0)) / nullif(t.n - z.n - 1, 0) AS vr
      FROM z CROSS JOIN t
      JOIN (SELECT zip_code, var_samp(logerror) AS v FROM r GROUP BY zip_code) var_samp_z
        ON var_samp_z.zip_code = z.zip_code),
w AS (SELECT *, vz / n AS a, greatest(vr, 0) / nr AS b FROM x)
SELECT zip_code, n AS sales, m AS mean_log_error, mr AS rest_mean_log_error,
       CASE WHEN n >= 2 AND nr >= 2 AND a + b > 0 THEN (m - mr) / sqrt(a + b) END AS t_stat,
       CASE WHEN n >= 2 AND nr >= 2 AND a + b > 0
            THEN (a + b) * (a + b) / (a * a / (n - 1) + b * b / (nr - 1)) END AS dof
FROM w
