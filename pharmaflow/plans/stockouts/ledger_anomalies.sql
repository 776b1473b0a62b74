-- Transactions breaking the ledger rules, one row per reason.
WITH f AS (SELECT lower(med_name) AS k, med_name, emergency_status FROM formulary),
r AS (SELECT DISTINCT * FROM dispense_log),
n AS (
  SELECT r.transaction_id, r.machine, r.day,
         coalesce(f.med_name, regexp_replace(trim(r.medication), ' +', ' ', 'g')) AS medication,
         r.txn_type, lower(trim(r.txn_type)) AS kind, r.amt_remaining, r.seq,
         f.med_name IS NOT NULL AS in_formulary, f.emergency_status
  FROM r LEFT JOIN f ON f.k = lower(regexp_replace(trim(r.medication), ' +', ' ', 'g'))
), p AS (
  SELECT n.*, lag(amt_remaining) OVER (PARTITION BY machine, medication ORDER BY day, seq) AS prev FROM n
), y AS (SELECT * FROM n WHERE day BETWEEN DATE '2020-01-01' AND DATE '2020-12-31')
, dup AS (SELECT transaction_id FROM dispense_log GROUP BY transaction_id HAVING count(*) > 1),
v AS (
  SELECT transaction_id, machine, seq, 'unknown_type' AS reason FROM p WHERE kind NOT IN ('withdrawal', 'refill')
  UNION ALL SELECT transaction_id, machine, seq, 'null_balance' FROM p WHERE amt_remaining IS NULL
  UNION ALL SELECT transaction_id, machine, seq, 'unknown_medication' FROM p WHERE NOT in_formulary
  UNION ALL SELECT transaction_id, machine, seq, 'balance_jump' FROM p
    WHERE prev IS NOT NULL AND amt_remaining IS NOT NULL
      AND ((kind = 'withdrawal' AND amt_remaining <> prev - 1) OR (kind = 'refill' AND amt_remaining <= prev))
  UNION ALL SELECT transaction_id, machine, seq, 'duplicate' FROM p WHERE transaction_id IN (SELECT transaction_id FROM dup)
)
SELECT transaction_id, machine, seq, reason FROM v
