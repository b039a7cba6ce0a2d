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
)
SELECT * FROM acquired
