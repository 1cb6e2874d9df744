-- One row per response id, answers in scale spelling, each member's latest
-- submission (ties to the greater response id) marked.
WITH r AS (SELECT * FROM survey_responses QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY submitted_at) = 1),
latest AS (SELECT affiliate_id, arg_max(response_id, (submitted_at, response_id)) AS latest_id FROM r WHERE affiliate_id IS NOT NULL GROUP BY affiliate_id)
SELECT r.response_id, r.affiliate_id, r.submitted_at, CASE lower(trim(satisfaction, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) WHEN 'very satisfied' THEN 'Very satisfied' WHEN 'satisfied' THEN 'Satisfied' WHEN 'neutral' THEN 'Neutral' WHEN 'dissatisfied' THEN 'Dissatisfied' WHEN 'very dissatisfied' THEN 'Very dissatisfied' WHEN 'not sure' THEN 'Not sure' END AS satisfaction, r.reported,
       r.age_bin, r.race_bin, r.sex_bin, r.weight,
       (r.affiliate_id IS NULL OR r.response_id = l.latest_id) AS is_latest
FROM r LEFT JOIN latest l ON l.affiliate_id = r.affiliate_id
