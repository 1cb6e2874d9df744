-- Pending and on-leave rows flagged exactly 'Y', each with the mailing
-- address, or the whole submitted address when mailing line 1 is NULL.
SELECT col0_local_district, col1_local, col2_local_name, col5_member_number, col11_member_status,
       col7_clock, first_name, middle_name, last_name, name_suffix,
       CASE WHEN mail_address_line_1 IS NULL THEN col14_address2 ELSE mail_address_line_1 END AS addr_line_1,
       CASE WHEN mail_address_line_1 IS NULL THEN col13_address1 ELSE mail_address_line_2 END AS addr_line_2,
       CASE WHEN mail_address_line_1 IS NULL THEN col16_city ELSE mail_address_city END AS city,
       CASE WHEN mail_address_line_1 IS NULL THEN col17_province_state ELSE mail_address_state END AS state,
       CASE WHEN mail_address_line_1 IS NULL THEN col18_zip ELSE mail_address_zip END AS zip
FROM matched_roster
WHERE roster IN ('pending', 'on_leave') AND receive_ballot = 'Y'
