SELECT date_trunc('hour', booked_at) AS booked_hour, booked_at,
       (step % 7 + 7) % 7 AS days, (step % 24 + 24) % 24 AS hours, step, txn_type, amount,
       nameorig, oldbalanceorg, newbalanceorig,
       try_cast(oldbalanceorg - newbalanceorig AS DECIMAL(18, 2)) AS difforg,
       namedest, oldbalancedest, newbalancedest,
       try_cast(oldbalancedest - newbalancedest AS DECIMAL(18, 2)) AS diffdest,
       isfraud, isflaggedfraud
FROM payments
