-- One row per member from their newest record (period, cycle, file arrival,
-- file name), with first period and cycles seen.
WITH lc AS (
    SELECT file_name, max(line_no) FILTER (WHERE record <> '') AS last_line_no FROM dues_lines GROUP BY file_name
),
tr AS (
    SELECT l.file_name, l.line_no FROM dues_lines l
    JOIN lc ON l.file_name = lc.file_name AND l.line_no = lc.last_line_no
    WHERE starts_with(l.record, 'Z')
),
dr AS (
    SELECT l.* FROM dues_lines l
    WHERE l.record <> '' AND NOT EXISTS (SELECT 1 FROM tr WHERE tr.file_name = l.file_name AND tr.line_no = l.line_no)
),
ck AS (
    SELECT file_name, line_no, trim(substr(record, 1, 9), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS id,
           nullif(trim(substr(record, 39, 2), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '') AS class_v,
           nullif(trim(substr(record, 114, 1), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '') AS bu_v,
           trim(substr(record, 49, 4), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS dues_rate,
           trim(substr(record, 120, 4), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS paid_dues,
           trim(substr(record, 124, 7), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS biweekly_wage,
           trim(substr(record, 169, 5), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS misc_deduct
    FROM dr
),
flags AS (
    SELECT *,
           (class_v IS NULL OR class_v NOT IN ('RF', 'RP')) AS class_bad,
           (bu_v IS NULL OR bu_v NOT IN ('A', 'R', 'P', 'S', 'G', 'U', '6', '7', '&', 'V', 'X', 'Y')) AS bu_bad,
           NOT regexp_matches(dues_rate, '^[0-9]+$') AS dues_rate_bad,
           NOT regexp_matches(paid_dues, '^[0-9]+$') AS paid_dues_bad,
           NOT regexp_matches(biweekly_wage, '^[0-9]+$') AS biweekly_wage_bad,
           NOT regexp_matches(misc_deduct, '^[0-9]+$') AS misc_deduct_bad,
           id = '' AS id_missing
    FROM ck
),
sm AS (
    SELECT file_name, pay_unit, dues_cycle, count(*) AS lines,
           count(*) FILTER (WHERE record <> '') AS nonempty_lines,
           count(*) FILTER (WHERE starts_with(record, 'Z')) AS z_records,
           count(*) FILTER (WHERE length(record) > length(regexp_replace(record, '[^\x00-\x7F]', '', 'g'))) AS non_ascii_lines,
           max(line_no) FILTER (WHERE record <> '') AS last_line_no,
           max(received_at) AS received_at
    FROM dues_lines GROUP BY file_name, pay_unit, dues_cycle
),
sm2 AS (
    SELECT sm.*, coalesce(tr.line_no IS NOT NULL, false) AS trailer_ok,
           CAST(nonempty_lines - CASE WHEN tr.line_no IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS data_records
    FROM sm LEFT JOIN tr ON tr.file_name = sm.file_name
),
rep AS (
    SELECT file_name, sum(n) AS repeated_id_records FROM (
        SELECT file_name, id, count(*) AS n FROM flags WHERE NOT id_missing GROUP BY file_name, id HAVING count(*) >= 2
    ) GROUP BY file_name
),
cnt AS (
    SELECT file_name,
           count(*) FILTER (WHERE class_bad OR bu_bad) AS domain_violation_records,
           count(*) FILTER (WHERE dues_rate_bad OR paid_dues_bad OR biweekly_wage_bad OR misc_deduct_bad) AS bad_number_records,
           count(*) FILTER (WHERE id_missing) AS missing_id_records
    FROM flags GROUP BY file_name
),
gate AS (
    SELECT sm2.file_name, sm2.pay_unit, sm2.dues_cycle, sm2.data_records, sm2.trailer_ok,
           CAST(sm2.non_ascii_lines AS BIGINT) AS non_ascii_lines,
           CAST(coalesce(cnt.domain_violation_records, 0) AS BIGINT) AS domain_violation_records,
           CAST(coalesce(cnt.bad_number_records, 0) AS BIGINT) AS bad_number_records,
           CAST(coalesce(cnt.missing_id_records, 0) AS BIGINT) AS missing_id_records,
           CAST(coalesce(rep.repeated_id_records, 0) AS BIGINT) AS repeated_id_records,
           sm2.received_at
    FROM sm2 LEFT JOIN cnt ON cnt.file_name = sm2.file_name LEFT JOIN rep ON rep.file_name = sm2.file_name
),
gate2 AS (
    SELECT *, trailer_ok AND data_records > 0 AND non_ascii_lines = 0 AND domain_violation_records = 0
              AND bad_number_records = 0 AND missing_id_records = 0 AND repeated_id_records = 0 AS passed
    FROM gate
),
cl AS (
    SELECT dr.file_name, dr.pay_unit, dr.dues_cycle, g.received_at, trim(substr(record, 1, 9), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS raw_id,
           nullif(regexp_replace(trim(substr(record, 1, 9), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS uuid,
           nullif(regexp_replace(trim(substr(record, 10, 1), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS key_type,
           nullif(regexp_replace(trim(substr(record, 11, 3), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS filler1,
           nullif(regexp_replace(trim(substr(record, 14, 3), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS auth_dept_code,
           nullif(regexp_replace(trim(substr(record, 17, 2), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS loc_code,
           nullif(regexp_replace(trim(substr(record, 19, 20), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS last_name,
           nullif(regexp_replace(trim(substr(record, 39, 2), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS class,
           nullif(regexp_replace(trim(substr(record, 41, 8), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS whitespace1,
           nullif(regexp_replace(trim(substr(record, 49, 4), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS dues_rate,
           nullif(regexp_replace(trim(substr(record, 53, 25), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS home_address,
           nullif(regexp_replace(trim(substr(record, 78, 25), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS home_city,
           nullif(regexp_replace(trim(substr(record, 103, 5), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS home_zip5,
           nullif(regexp_replace(trim(substr(record, 109, 4), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS home_zip4,
           nullif(regexp_replace(trim(substr(record, 113, 1), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS member_type,
           nullif(regexp_replace(trim(substr(record, 114, 1), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS bu,
           nullif(regexp_replace(trim(substr(record, 115, 5), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS job_title_code,
           nullif(regexp_replace(trim(substr(record, 120, 4), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS paid_dues,
           nullif(regexp_replace(trim(substr(record, 124, 7), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS biweekly_wage,
           nullif(regexp_replace(trim(substr(record, 131, 3), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS filler3,
           nullif(regexp_replace(trim(substr(record, 134, 1), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS gender,
           nullif(regexp_replace(trim(substr(record, 135, 9), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS filler4,
           nullif(regexp_replace(trim(substr(record, 144, 6), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS anniversary,
           nullif(regexp_replace(trim(substr(record, 150, 4), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS increment_step,
           nullif(regexp_replace(trim(substr(record, 154, 10), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS filler5,
           nullif(regexp_replace(trim(substr(record, 164, 1), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS not_in_pay_status,
           nullif(regexp_replace(trim(substr(record, 165, 4), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS filler6,
           nullif(regexp_replace(trim(substr(record, 169, 5), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '') AS misc_deduct
    FROM dr JOIN gate2 g ON g.file_name = dr.file_name AND g.passed
),
sp AS (
    SELECT *,
           CASE WHEN strpos(last_name, ',') > 0 THEN left(last_name, length(last_name) - length(regexp_extract(last_name, ',([^,]*)$', 1)) - 1) ELSE last_name END AS ln_before,
           CASE WHEN strpos(last_name, ',') > 0 THEN trim(regexp_extract(last_name, ',([^,]*)$', 1), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS fn_full,
           CASE WHEN strpos(home_city, ' ') > 0 THEN left(home_city, length(home_city) - length(regexp_extract(home_city, ' ([^ ]*)$', 1)) - 1) ELSE home_city END AS city_part,
           CASE WHEN strpos(home_city, ' ') > 0 THEN regexp_extract(home_city, ' ([^ ]*)$', 1) END AS state_part
    FROM cl
),
sp2 AS (
    SELECT *,
           CASE WHEN strpos(fn_full, ' ') > 0 THEN left(fn_full, length(fn_full) - length(regexp_extract(fn_full, ' ([^ ]*)$', 1)) - 1) ELSE fn_full END AS fn_part,
           CASE WHEN strpos(fn_full, ' ') > 0 THEN regexp_extract(fn_full, ' ([^ ]*)$', 1) END AS mn_part
    FROM sp
),
ing AS (
    SELECT file_name, substr(pay_unit, 2) AS pu,
           CAST(strptime(substr(dues_cycle, 1, 6) || '01', '%Y%m%d') AS DATE) AS time_period,
           right(dues_cycle, 1) AS cycle,
           md5(raw_id) AS uuid, key_type, filler1, auth_dept_code, loc_code,
           array_to_string(list_transform(regexp_extract_all(trim(ln_before, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '\pL+|[^\pL]+'), lambda p: CASE WHEN regexp_matches(p, '^\pL') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS last_name,
           array_to_string(list_transform(regexp_extract_all(fn_part, '\pL+|[^\pL]+'), lambda p: CASE WHEN regexp_matches(p, '^\pL') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS first_name,
           array_to_string(list_transform(regexp_extract_all(mn_part, '\pL+|[^\pL]+'), lambda p: CASE WHEN regexp_matches(p, '^\pL') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS middle_name,
           class, whitespace1, CAST(CAST(dues_rate AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(19,2)) AS dues_rate,
           array_to_string(list_transform(regexp_extract_all(home_address, '\pL+|[^\pL]+'), lambda p: CASE WHEN regexp_matches(p, '^\pL') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS home_address,
           array_to_string(list_transform(regexp_extract_all(city_part, '\pL+|[^\pL]+'), lambda p: CASE WHEN regexp_matches(p, '^\pL') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS home_city,
           array_to_string(list_transform(regexp_extract_all(state_part, '\pL+|[^\pL]+'), lambda p: CASE WHEN regexp_matches(p, '^\pL') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS home_state,
           home_zip5, home_zip4, member_type, bu, job_title_code,
           CAST(CAST(paid_dues AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(19,2)) AS paid_dues, CAST(CAST(biweekly_wage AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(19,2)) AS biweekly_wage,
           filler3, gender, filler4, anniversary, increment_step, filler5, not_in_pay_status, filler6,
           CAST(misc_deduct AS INTEGER) AS misc_deduct,
           CASE bu WHEN 'A' THEN 'Administrative and Clerical' WHEN 'R' THEN 'Primary Level Supervisor'
                   WHEN 'P' THEN 'Professional' WHEN 'S' THEN 'Secondary Level Supervisor'
                   WHEN 'G' THEN 'Judiciary' WHEN 'U' THEN 'Judiciary' WHEN '6' THEN 'Judiciary' WHEN '7' THEN 'Judiciary' END AS barg_unit,
           CASE WHEN bu IN ('A', 'R', 'P', 'S') THEN 'Executive' WHEN bu IN ('G', 'U', '6', '7') THEN 'Judicial' END AS branch,
           received_at
    FROM sp2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY time_period DESC, cycle DESC, received_at DESC, file_name DESC) AS rn,
           min(time_period) OVER (PARTITION BY uuid) AS first_period
    FROM ing
),
seen AS (SELECT uuid, count(*) AS cycles_seen FROM (SELECT DISTINCT uuid, time_period, cycle FROM ing) GROUP BY uuid)
SELECT r.uuid, pu, time_period, cycle, file_name, last_name, first_name, middle_name, home_address, home_city,
       home_state, home_zip5, bu, barg_unit, dues_rate, paid_dues, biweekly_wage, first_period, s.cycles_seen
FROM ranked r JOIN seen s ON s.uuid = r.uuid WHERE rn = 1
