SELECT s.id, s.parcelid, s.logerror, s.transactiondate
FROM parcel_predictions s
JOIN (SELECT parcelid, max(transactiondate) AS m FROM parcel_predictions
      WHERE transactiondate IS NOT NULL GROUP BY parcelid) l
  ON l.parcelid = s.parcelid AND s.transactiondate = l.m
