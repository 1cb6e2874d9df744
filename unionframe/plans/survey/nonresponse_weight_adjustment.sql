-- Respondents' weights scaled by their stratum's unit weight over its
-- responding weight; ids on several distinct frame rows are left out.
WITH rows_ AS (SELECT DISTINCT * FROM sample_frame WHERE strata_id IS NOT NULL AND samp_weight IS NOT NULL),
u AS (SELECT affiliate_id, min(strata_id) AS strata_id, min(samp_weight) AS samp_weight FROM rows_ GROUP BY affiliate_id HAVING count(*) = 1),
r AS (SELECT DISTINCT affiliate_id FROM survey_responses WHERE affiliate_id IS NOT NULL),
f AS (SELECT u.*, u.affiliate_id IN (SELECT affiliate_id FROM r) AS responded FROM u),
t AS (SELECT strata_id, sum(samp_weight) AS all_w, sum(samp_weight) FILTER (WHERE responded) AS resp_w FROM f GROUP BY strata_id)
SELECT f.affiliate_id, f.strata_id, f.samp_weight AS base_weight, f.samp_weight * (t.all_w / t.resp_w) AS adjusted_weight
FROM f JOIN t ON t.strata_id = f.strata_id WHERE f.responded
