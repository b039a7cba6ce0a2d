SELECT id, abs(logerror) AS abs_logerror, CAST(transactiondate AS TIMESTAMP) AS transaction_date,
       CASE WHEN logerror > -5 AND logerror <= -0.2 THEN '(-5.0, -0.2]'
            WHEN logerror > -0.2 AND logerror <= -0.05 THEN '(-0.2, -0.05]'
            WHEN logerror > -0.05 AND logerror <= 0.05 THEN '(-0.05, 0.05]'
            WHEN logerror > 0.05 AND logerror <= 0.2 THEN '(0.05, 0.2]'
            WHEN logerror > 0.2 AND logerror <= 4 THEN '(0.2, 4.0]' END AS logerror_bins
FROM parcel_predictions
