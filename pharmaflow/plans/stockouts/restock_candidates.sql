-- Per machine, top five by refills to expand and bottom five non-emergency formulary drugs by withdrawals to remove.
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
, per AS (
  SELECT machine, medication, count(*) FILTER (WHERE kind = 'refill') AS refills,
         count(*) FILTER (WHERE kind = 'withdrawal') AS withdrawals, bool_or(in_formulary) AS in_formulary,
         max(emergency_status) AS emergency_status
  FROM y GROUP BY machine, medication
), e AS (
  SELECT machine, 'expand' AS action, medication, refills AS n,
         row_number() OVER (PARTITION BY machine ORDER BY refills DESC, medication COLLATE "C") AS rank
  FROM per WHERE refills > 0
), d AS (
  SELECT machine, 'remove' AS action, medication, withdrawals AS n,
         row_number() OVER (PARTITION BY machine ORDER BY withdrawals, medication COLLATE "C") AS rank
  FROM per WHERE in_formulary AND coalesce(emergency_status <> 'Yes', true)
)
SELECT machine, action, rank::INTEGER AS rank, medication, n::BIGINT AS n FROM (SELECT * FROM e UNION ALL SELECT * FROM d) WHERE rank <= 5
