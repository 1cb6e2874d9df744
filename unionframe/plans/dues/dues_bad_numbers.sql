-- Data records whose amount or deduction fields are blank or not all digits.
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
)
SELECT file_name, line_no, 'dues_rate' AS field, nullif(dues_rate, '') AS value FROM flags WHERE dues_rate_bad
UNION ALL
SELECT file_name, line_no, 'paid_dues', nullif(paid_dues, '') FROM flags WHERE paid_dues_bad
UNION ALL
SELECT file_name, line_no, 'biweekly_wage', nullif(biweekly_wage, '') FROM flags WHERE biweekly_wage_bad
UNION ALL
SELECT file_name, line_no, 'misc_deduct', nullif(misc_deduct, '') FROM flags WHERE misc_deduct_bad
