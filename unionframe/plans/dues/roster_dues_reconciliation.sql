-- Reported and filed dues of each person and month, by an outer join of both sides' sums.
WITH ids AS (SELECT DISTINCT * REPLACE (regexp_replace(id_value, '[\s\x{0B}\x{85}\p{Z}-]', '', 'g') AS id_value), id_value AS given FROM deduction_reports),
r AS (
    SELECT report_month AS month, md5(id_value) AS id_hash, list(DISTINCT pay_unit[2:]) AS units,
           CAST(CAST(sum(coalesce(deducted_cents, 0)) AS DECIMAL(27,2)) / 100 AS DECIMAL(29,2)) AS reported_dues
    FROM ids WHERE id_value <> '' GROUP BY ALL
),
p AS (
    SELECT time_period AS month, uuid AS id_hash, list(DISTINCT pu) AS units, CAST(sum(paid_dues) AS DECIMAL(29,2)) AS paid_dues, count(DISTINCT cycle) AS cycles
    FROM dues_rows GROUP BY ALL
)
SELECT month, id_hash, list_sort(list_distinct(list_concat(r.units, p.units))) AS pay_units, reported_dues, paid_dues, coalesce(cycles, 0) AS cycles,
       CASE WHEN p.id_hash IS NULL THEN 'not in dues files' WHEN r.id_hash IS NULL THEN 'not reported'
            WHEN reported_dues = paid_dues THEN 'agrees' ELSE 'differs' END AS outcome
FROM r FULL JOIN p USING (month, id_hash)
