-- Aggregates over staged rows. Means and rates are rounded on integers, halves away from zero.
count(*) AS observed,
sum(CASE WHEN is_delayed THEN 1 ELSE 0 END)::BIGINT AS delayed,
sum(CASE WHEN delay_category = 'severe' THEN 1 ELSE 0 END)::BIGINT AS severe,
sum(CASE WHEN delay_category = 'moderate' THEN 1 ELSE 0 END)::BIGINT AS moderate,
sum(CASE WHEN delay_category = 'minor' THEN 1 ELSE 0 END)::BIGINT AS minor,
sum(round(delay_minutes * 100)::BIGINT) AS hundredths,
sign(hundredths) * ((2 * abs(hundredths) + count(delay_minutes)) // nullif(2 * count(delay_minutes), 0)) / 100
    AS mean_minutes,
round(max(delay_minutes), 2) AS max_minutes,
(20000 * delayed + observed) // nullif(2 * observed, 0) / 100 AS delayed_pct,
(20000 * severe + observed) // nullif(2 * observed, 0) / 100 AS severe_pct
