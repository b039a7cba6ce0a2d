SELECT p.parcelid, ac.airconditioningdesc, ar.architecturalstyledesc, bc.buildingclassdesc,
       he.heatingorsystemdesc, st.storydesc, tc.typeconstructiondesc, lu.propertylandusedesc
FROM parcel_properties p
LEFT JOIN airconditioningtype ac ON ac.airconditioningtypeid = p.airconditioningtypeid
LEFT JOIN architecturalstyletype ar ON ar.architecturalstyletypeid = p.architecturalstyletypeid
LEFT JOIN buildingclasstype bc ON bc.buildingclasstypeid = p.buildingclasstypeid
LEFT JOIN heatingorsystemtype he ON he.heatingorsystemtypeid = p.heatingorsystemtypeid
LEFT JOIN storytype st ON st.storytypeid = p.storytypeid
LEFT JOIN typeconstructiontype tc ON tc.typeconstructiontypeid = p.typeconstructiontypeid
LEFT JOIN propertylandusetype lu ON lu.propertylandusetypeid = p.propertylandusetypeid
