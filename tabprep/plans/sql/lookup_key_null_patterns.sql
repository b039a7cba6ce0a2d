SELECT airconditioningtypeid IS NULL AS airconditioningtypeid_missing, architecturalstyletypeid IS NULL AS architecturalstyletypeid_missing, buildingclasstypeid IS NULL AS buildingclasstypeid_missing, heatingorsystemtypeid IS NULL AS heatingorsystemtypeid_missing, storytypeid IS NULL AS storytypeid_missing, typeconstructiontypeid IS NULL AS typeconstructiontypeid_missing, propertylandusetypeid IS NULL AS propertylandusetypeid_missing, count(*) AS rows
FROM parcel_properties GROUP BY ALL
