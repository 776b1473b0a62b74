-- Numeric covariates and one 0/1 column per income and medication level.
SELECT uid,
       age::DOUBLE AS age,
       months_since_dx::DOUBLE AS months_since_dx,
       alc_abuse::DOUBLE AS alc_abuse,
       beck_anxiety::DOUBLE AS beck_anxiety,
       social_support::DOUBLE AS social_support,
       CASE WHEN income_cat = '125%-200% FPL' THEN 1.0 ELSE 0.0 END AS "income_cat_125%-200% FPL",
       CASE WHEN income_cat = '200%-400% FPL' THEN 1.0 ELSE 0.0 END AS "income_cat_200%-400% FPL",
       CASE WHEN income_cat = '400%+ FPL' THEN 1.0 ELSE 0.0 END AS "income_cat_400%+ FPL",
       CASE WHEN income_cat = '<125% FPL' THEN 1.0 ELSE 0.0 END AS "income_cat_<125% FPL",
       CASE WHEN ptsd_rx = 'clonazepam' THEN 1.0 ELSE 0.0 END AS "ptsd_rx_clonazepam",
       CASE WHEN ptsd_rx = 'midazolam' THEN 1.0 ELSE 0.0 END AS "ptsd_rx_midazolam",
       CASE WHEN ptsd_rx = 'nefazodone' THEN 1.0 ELSE 0.0 END AS "ptsd_rx_nefazodone",
       CASE WHEN ptsd_rx = 'paroxetine' THEN 1.0 ELSE 0.0 END AS "ptsd_rx_paroxetine",
       CASE WHEN ptsd_rx = 'phenelzine' THEN 1.0 ELSE 0.0 END AS "ptsd_rx_phenelzine",
       CASE WHEN ptsd_rx = 'sertraline' THEN 1.0 ELSE 0.0 END AS "ptsd_rx_sertraline"
FROM (SELECT DISTINCT * FROM survey_responses)
