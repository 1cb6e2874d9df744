-- Every non-empty line cut into its 27 raw fields.
SELECT file_name, line_no, pay_unit, dues_cycle,
       substr(record, 1, 9) AS uuid,
       substr(record, 10, 1) AS key_type,
       substr(record, 11, 3) AS filler1,
       substr(record, 14, 3) AS auth_dept_code,
       substr(record, 17, 2) AS loc_code,
       substr(record, 19, 20) AS last_name,
       substr(record, 39, 2) AS class,
       substr(record, 41, 8) AS whitespace1,
       substr(record, 49, 4) AS dues_rate,
       substr(record, 53, 25) AS home_address,
       substr(record, 78, 25) AS home_city,
       substr(record, 103, 5) AS home_zip5,
       substr(record, 109, 4) AS home_zip4,
       substr(record, 113, 1) AS member_type,
       substr(record, 114, 1) AS bu,
       substr(record, 115, 5) AS job_title_code,
       substr(record, 120, 4) AS paid_dues,
       substr(record, 124, 7) AS biweekly_wage,
       substr(record, 131, 3) AS filler3,
       substr(record, 134, 1) AS gender,
       substr(record, 135, 9) AS filler4,
       substr(record, 144, 6) AS anniversary,
       substr(record, 150, 4) AS increment_step,
       substr(record, 154, 10) AS filler5,
       substr(record, 164, 1) AS not_in_pay_status,
       substr(record, 165, 4) AS filler6,
       substr(record, 169, 5) AS misc_deduct
FROM dues_lines WHERE record <> ''
