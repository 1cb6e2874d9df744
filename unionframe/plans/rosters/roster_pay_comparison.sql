-- Median pay per employer and title, beside the median over every person of that title elsewhere.
WITH p AS (
    SELECT employer_code, trim(regexp_replace(lower(job_title), '\s+', ' ', 'g')) AS job_title, rate_of_pay AS pay
    FROM history WHERE valid_to IS NULL AND job_title IS NOT NULL AND rate_of_pay IS NOT NULL
),
own AS (SELECT employer_code, job_title, list_sort(list(pay)) AS l FROM p GROUP BY ALL),
others AS (
    SELECT o.employer_code, o.job_title, count(DISTINCT p.employer_code) AS employers, list_sort(list(p.pay)) AS l
    FROM own o JOIN p ON p.job_title = o.job_title AND p.employer_code <> o.employer_code GROUP BY ALL
),
m AS (
    SELECT employer_code, job_title, len(own.l) AS people,
           CAST((own.l[(len(own.l) + 1) // 2] + own.l[(len(own.l) + 2) // 2]) * 0.5 AS DECIMAL(12,3)) AS median_pay,
           coalesce(employers, 0) AS other_employers, coalesce(len(others.l), 0) AS other_people,
           CAST((others.l[(len(others.l) + 1) // 2] + others.l[(len(others.l) + 2) // 2]) * 0.5 AS DECIMAL(12,3)) AS other_median_pay
    FROM own LEFT JOIN others USING (employer_code, job_title)
)
SELECT *, CAST(median_pay - other_median_pay AS DECIMAL(12,3)) AS pay_gap FROM m
