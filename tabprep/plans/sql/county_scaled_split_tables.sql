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
ordered AS (
    SELECT *, row_number() OVER (ORDER BY md5('123:' || CAST(sale_id AS VARCHAR)), sale_id) AS rn,
           count(*) OVER () AS n
    FROM acquired),
labelled AS (
    SELECT *, CASE WHEN rn <= (2 * n + 9) // 10 THEN 'test'
                   WHEN rn <= (2 * n + 9) // 10 + (3 * (n - (2 * n + 9) // 10) + 9) // 10 THEN 'validate'
                   ELSE 'train' END AS split
    FROM ordered),
x AS (SELECT sale_id, split, fips, bedroomcnt AS bedrooms, bathroomcnt AS bathrooms, calculatedfinishedsquarefeet AS area, yearbuilt AS year_built, lotsizesquarefeet AS lot_size, latitude AS latitude, longitude AS longitude, bedroomcnt + bathroomcnt AS bed_and_bath FROM labelled),
f AS (SELECT min(bedrooms) AS bedrooms_lo, max(bedrooms) AS bedrooms_hi, min(bathrooms) AS bathrooms_lo, max(bathrooms) AS bathrooms_hi, min(area) AS area_lo, max(area) AS area_hi, min(year_built) AS year_built_lo, max(year_built) AS year_built_hi, min(lot_size) AS lot_size_lo, max(lot_size) AS lot_size_hi, min(latitude) AS latitude_lo, max(latitude) AS latitude_hi, min(longitude) AS longitude_lo, max(longitude) AS longitude_hi, min(bed_and_bath) AS bed_and_bath_lo, max(bed_and_bath) AS bed_and_bath_hi FROM x WHERE split = 'train')
SELECT sale_id, split, CASE fips WHEN 6037 THEN 'LA' WHEN 6059 THEN 'OC' WHEN 6111 THEN 'VC' END AS county, (bedrooms - f.bedrooms_lo) / CASE WHEN f.bedrooms_hi = f.bedrooms_lo THEN 1 ELSE f.bedrooms_hi - f.bedrooms_lo END AS bedrooms, (bathrooms - f.bathrooms_lo) / CASE WHEN f.bathrooms_hi = f.bathrooms_lo THEN 1 ELSE f.bathrooms_hi - f.bathrooms_lo END AS bathrooms, (area - f.area_lo) / CASE WHEN f.area_hi = f.area_lo THEN 1 ELSE f.area_hi - f.area_lo END AS area, (year_built - f.year_built_lo) / CASE WHEN f.year_built_hi = f.year_built_lo THEN 1 ELSE f.year_built_hi - f.year_built_lo END AS year_built, (lot_size - f.lot_size_lo) / CASE WHEN f.lot_size_hi = f.lot_size_lo THEN 1 ELSE f.lot_size_hi - f.lot_size_lo END AS lot_size, (latitude - f.latitude_lo) / CASE WHEN f.latitude_hi = f.latitude_lo THEN 1 ELSE f.latitude_hi - f.latitude_lo END AS latitude, (longitude - f.longitude_lo) / CASE WHEN f.longitude_hi = f.longitude_lo THEN 1 ELSE f.longitude_hi - f.longitude_lo END AS longitude, (bed_and_bath - f.bed_and_bath_lo) / CASE WHEN f.bed_and_bath_hi = f.bed_and_bath_lo THEN 1 ELSE f.bed_and_bath_hi - f.bed_and_bath_lo END AS bed_and_bath FROM x, f WHERE fips IN (6037, 6059, 6111)
