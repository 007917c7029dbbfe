-- Every payment with its shortfall, paid share, days late and days early.
SELECT *,
    amt_instalment - amt_payment AS payment_diff,
    amt_payment / nullif(amt_instalment, 0) AS payment_ratio,
    if(days_entry_payment < days_instalment, 0, days_entry_payment - days_instalment) AS dpd,
    if(days_entry_payment > days_instalment, 0, days_instalment - days_entry_payment) AS dbd
FROM installments_payments
