SELECT parcelid, max(transactiondate) AS last_sale, count(*) AS sales
FROM parcel_predictions GROUP BY parcelid
