-- Weighted answer shares per stratum with standard errors, from each respondent's deviation.
WITH g AS (
    SELECT a.strata_id, a.adjusted_weight AS w, q.question,
           CASE q.question WHEN 'satisfaction' THEN c.satisfaction ELSE coalesce(c.reported, '(blank)') END AS answer
    FROM adjusted a JOIN clean c ON c.affiliate_id = a.affiliate_id AND c.is_latest
    CROSS JOIN (VALUES ('satisfaction'), ('reported')) q(question)
),
g2 AS (SELECT * FROM g WHERE answer IS NOT NULL),
possible(question, answer) AS (VALUES
    ('satisfaction', 'Very satisfied'), ('satisfaction', 'Satisfied'), ('satisfaction', 'Neutral'),
    ('satisfaction', 'Dissatisfied'), ('satisfaction', 'Very dissatisfied'), ('satisfaction', 'Not sure'),
    ('reported', 'Reported'), ('reported', '(blank)')),
s AS (
    SELECT g2.strata_id, g2.question, p.answer, count(*) AS n, sum(w) AS all_w,
           sum(CASE WHEN g2.answer = p.answer THEN w ELSE 0 END) / sum(w) AS share
    FROM g2 JOIN possible p ON p.question = g2.question GROUP BY ALL
)
SELECT s.strata_id, s.question, s.answer, s.n AS respondents, s.share,
       CASE WHEN s.n > 1 THEN sqrt(s.n / (s.n - 1) * sum((w * (CASE WHEN g2.answer = s.answer THEN 1 ELSE 0 END - s.share)) ** 2)) / s.all_w END AS standard_error
FROM s JOIN g2 ON g2.strata_id = s.strata_id AND g2.question = s.question
GROUP BY s.strata_id, s.question, s.answer, s.n, s.share, s.all_w
