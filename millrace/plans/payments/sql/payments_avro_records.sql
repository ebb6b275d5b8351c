SELECT step, txn_type, amount::FLOAT AS amount, nameorig, oldbalanceorg::FLOAT AS oldbalanceorg,
       newbalanceorig::FLOAT AS newbalanceorig, namedest, oldbalancedest::FLOAT AS oldbalancedest,
       newbalancedest::FLOAT AS newbalancedest, isfraud, isflaggedfraud
FROM payments
WHERE COLUMNS(* EXCLUDE booked_at) IS NOT NULL
