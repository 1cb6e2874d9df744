-- Per file: every check's count and whether the file may load.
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
)
SELECT file_name, pay_unit, dues_cycle, data_records, trailer_ok, non_ascii_lines, domain_violation_records,
       bad_number_records, missing_id_records, repeated_id_records, passed
FROM gate2
