SELECT * FROM installments_rollup
