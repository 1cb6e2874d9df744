-- Every matched_roster row with all 33 columns as text, unchanged.
SELECT col5_member_number, roster, col0_local_district, col1_local, col2_local_name, col3_employer, col7_clock, col11_member_status, col12_cell_phone, col13_address1, col14_address2, col16_city, col17_province_state, col18_zip, match_id, match_confidence, first_name, middle_name, last_name, name_suffix, mail_address_line_1, mail_address_line_2, mail_address_city, mail_address_state, mail_address_zip, registration_address_line_1, registration_address_city, registration_address_state, county_name, congressional_district, partisanship_model, absentee_flag, receive_ballot
FROM matched_roster
