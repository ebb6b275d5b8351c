-- The payments with NaN as null and with their calendar fields.
SELECT * REPLACE (
           nullif(amount, 'nan') AS amount,
           nullif(oldbalanceorg, 'nan') AS oldbalanceorg,
           nullif(newbalanceorig, 'nan') AS newbalanceorig,
           nullif(oldbalancedest, 'nan') AS oldbalancedest,
           nullif(newbalancedest, 'nan') AS newbalancedest),
       (step % 7 + 7) % 7 AS days, (step % 24 + 24) % 24 AS hours,
       round_even(step / 24, 0)::INT AS day_trans
FROM payments
