-- Formulary medications per 2020 refill count, zero included.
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
, c AS (SELECT medication, count(*) AS refills FROM y WHERE kind = 'refill' GROUP BY medication),
m AS (SELECT coalesce(c.refills, 0) AS stockouts FROM formulary LEFT JOIN c ON c.medication = formulary.med_name)
SELECT stockouts::BIGINT AS stockouts, count(*)::BIGINT AS n_medications FROM m GROUP BY stockouts
