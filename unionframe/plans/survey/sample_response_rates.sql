-- Per frame stratum: distinct members, respondents among them, and the rate.
WITH u AS (SELECT DISTINCT strata_id, strata, affiliate_id FROM sample_frame),
r AS (SELECT DISTINCT affiliate_id FROM survey_responses WHERE affiliate_id IS NOT NULL)
SELECT strata_id, strata, count(*) AS units,
       count(*) FILTER (WHERE affiliate_id IN (SELECT affiliate_id FROM r)) AS respondents,
       count(*) FILTER (WHERE affiliate_id IN (SELECT affiliate_id FROM r)) / count(*) AS response_rate
FROM u GROUP BY strata_id, strata
