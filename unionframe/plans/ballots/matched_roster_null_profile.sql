-- Per column of matched_roster: NULL values, values empty after stripping
-- whitespace, and whether some or all values are NULL.
WITH t AS (SELECT count(*) AS n,
    count(*) FILTER (WHERE col5_member_number IS NULL) AS col5_member_number__null,
    count(*) FILTER (WHERE trim(col5_member_number, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS col5_member_number__empty,
    count(*) FILTER (WHERE roster IS NULL) AS roster__null,
    count(*) FILTER (WHERE trim(roster, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS roster__empty,
    count(*) FILTER (WHERE col0_local_district IS NULL) AS col0_local_district__null,
    count(*) FILTER (WHERE trim(col0_local_district, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS col0_local_district__empty,
    count(*) FILTER (WHERE col1_local IS NULL) AS col1_local__null,
    count(*) FILTER (WHERE trim(col1_local, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS col1_local__empty,
    count(*) FILTER (WHERE col2_local_name IS NULL) AS col2_local_name__null,
    count(*) FILTER (WHERE trim(col2_local_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS col2_local_name__empty,
    count(*) FILTER (WHERE col3_employer IS NULL) AS col3_employer__null,
    count(*) FILTER (WHERE trim(col3_employer, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS col3_employer__empty,
    count(*) FILTER (WHERE col7_clock IS NULL) AS col7_clock__null,
    count(*) FILTER (WHERE trim(col7_clock, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS col7_clock__empty,
    count(*) FILTER (WHERE col11_member_status IS NULL) AS col11_member_status__null,
    count(*) FILTER (WHERE trim(col11_member_status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS col11_member_status__empty,
    count(*) FILTER (WHERE col12_cell_phone IS NULL) AS col12_cell_phone__null,
    count(*) FILTER (WHERE trim(col12_cell_phone, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS col12_cell_phone__empty,
    count(*) FILTER (WHERE col13_address1 IS NULL) AS col13_address1__null,
    count(*) FILTER (WHERE trim(col13_address1, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS col13_address1__empty,
    count(*) FILTER (WHERE col14_address2 IS NULL) AS col14_address2__null,
    count(*) FILTER (WHERE trim(col14_address2, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS col14_address2__empty,
    count(*) FILTER (WHERE col16_city IS NULL) AS col16_city__null,
    count(*) FILTER (WHERE trim(col16_city, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS col16_city__empty,
    count(*) FILTER (WHERE col17_province_state IS NULL) AS col17_province_state__null,
    count(*) FILTER (WHERE trim(col17_province_state, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS col17_province_state__empty,
    count(*) FILTER (WHERE col18_zip IS NULL) AS col18_zip__null,
    count(*) FILTER (WHERE trim(col18_zip, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS col18_zip__empty,
    count(*) FILTER (WHERE match_id IS NULL) AS match_id__null,
    count(*) FILTER (WHERE trim(match_id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS match_id__empty,
    count(*) FILTER (WHERE match_confidence IS NULL) AS match_confidence__null,
    count(*) FILTER (WHERE trim(match_confidence, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS match_confidence__empty,
    count(*) FILTER (WHERE first_name IS NULL) AS first_name__null,
    count(*) FILTER (WHERE trim(first_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS first_name__empty,
    count(*) FILTER (WHERE middle_name IS NULL) AS middle_name__null,
    count(*) FILTER (WHERE trim(middle_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS middle_name__empty,
    count(*) FILTER (WHERE last_name IS NULL) AS last_name__null,
    count(*) FILTER (WHERE trim(last_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS last_name__empty,
    count(*) FILTER (WHERE name_suffix IS NULL) AS name_suffix__null,
    count(*) FILTER (WHERE trim(name_suffix, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS name_suffix__empty,
    count(*) FILTER (WHERE mail_address_line_1 IS NULL) AS mail_address_line_1__null,
    count(*) FILTER (WHERE trim(mail_address_line_1, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS mail_address_line_1__empty,
    count(*) FILTER (WHERE mail_address_line_2 IS NULL) AS mail_address_line_2__null,
    count(*) FILTER (WHERE trim(mail_address_line_2, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS mail_address_line_2__empty,
    count(*) FILTER (WHERE mail_address_city IS NULL) AS mail_address_city__null,
    count(*) FILTER (WHERE trim(mail_address_city, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS mail_address_city__empty,
    count(*) FILTER (WHERE mail_address_state IS NULL) AS mail_address_state__null,
    count(*) FILTER (WHERE trim(mail_address_state, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS mail_address_state__empty,
    count(*) FILTER (WHERE mail_address_zip IS NULL) AS mail_address_zip__null,
    count(*) FILTER (WHERE trim(mail_address_zip, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS mail_address_zip__empty,
    count(*) FILTER (WHERE registration_address_line_1 IS NULL) AS registration_address_line_1__null,
    count(*) FILTER (WHERE trim(registration_address_line_1, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS registration_address_line_1__empty,
    count(*) FILTER (WHERE registration_address_city IS NULL) AS registration_address_city__null,
    count(*) FILTER (WHERE trim(registration_address_city, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS registration_address_city__empty,
    count(*) FILTER (WHERE registration_address_state IS NULL) AS registration_address_state__null,
    count(*) FILTER (WHERE trim(registration_address_state, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS registration_address_state__empty,
    count(*) FILTER (WHERE county_name IS NULL) AS county_name__null,
    count(*) FILTER (WHERE trim(county_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS county_name__empty,
    count(*) FILTER (WHERE congressional_district IS NULL) AS congressional_district__null,
    count(*) FILTER (WHERE trim(congressional_district, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS congressional_district__empty,
    count(*) FILTER (WHERE partisanship_model IS NULL) AS partisanship_model__null,
    count(*) FILTER (WHERE trim(partisanship_model, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS partisanship_model__empty,
    count(*) FILTER (WHERE absentee_flag IS NULL) AS absentee_flag__null,
    count(*) FILTER (WHERE trim(absentee_flag, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS absentee_flag__empty,
    count(*) FILTER (WHERE receive_ballot IS NULL) AS receive_ballot__null,
    count(*) FILTER (WHERE trim(receive_ballot, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS receive_ballot__empty,
    0 AS unused FROM matched_roster)
SELECT column_name, null_rows, empty_rows, null_rows > 0 AS any_null, null_rows = n AS all_null FROM (
    SELECT 'col5_member_number' AS column_name, col5_member_number__null AS null_rows, col5_member_number__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'roster' AS column_name, roster__null AS null_rows, roster__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'col0_local_district' AS column_name, col0_local_district__null AS null_rows, col0_local_district__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'col1_local' AS column_name, col1_local__null AS null_rows, col1_local__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'col2_local_name' AS column_name, col2_local_name__null AS null_rows, col2_local_name__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'col3_employer' AS column_name, col3_employer__null AS null_rows, col3_employer__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'col7_clock' AS column_name, col7_clock__null AS null_rows, col7_clock__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'col11_member_status' AS column_name, col11_member_status__null AS null_rows, col11_member_status__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'col12_cell_phone' AS column_name, col12_cell_phone__null AS null_rows, col12_cell_phone__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'col13_address1' AS column_name, col13_address1__null AS null_rows, col13_address1__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'col14_address2' AS column_name, col14_address2__null AS null_rows, col14_address2__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'col16_city' AS column_name, col16_city__null AS null_rows, col16_city__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'col17_province_state' AS column_name, col17_province_state__null AS null_rows, col17_province_state__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'col18_zip' AS column_name, col18_zip__null AS null_rows, col18_zip__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'match_id' AS column_name, match_id__null AS null_rows, match_id__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'match_confidence' AS column_name, match_confidence__null AS null_rows, match_confidence__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'first_name' AS column_name, first_name__null AS null_rows, first_name__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'middle_name' AS column_name, middle_name__null AS null_rows, middle_name__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'last_name' AS column_name, last_name__null AS null_rows, last_name__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'name_suffix' AS column_name, name_suffix__null AS null_rows, name_suffix__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'mail_address_line_1' AS column_name, mail_address_line_1__null AS null_rows, mail_address_line_1__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'mail_address_line_2' AS column_name, mail_address_line_2__null AS null_rows, mail_address_line_2__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'mail_address_city' AS column_name, mail_address_city__null AS null_rows, mail_address_city__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'mail_address_state' AS column_name, mail_address_state__null AS null_rows, mail_address_state__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'mail_address_zip' AS column_name, mail_address_zip__null AS null_rows, mail_address_zip__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'registration_address_line_1' AS column_name, registration_address_line_1__null AS null_rows, registration_address_line_1__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'registration_address_city' AS column_name, registration_address_city__null AS null_rows, registration_address_city__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'registration_address_state' AS column_name, registration_address_state__null AS null_rows, registration_address_state__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'county_name' AS column_name, county_name__null AS null_rows, county_name__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'congressional_district' AS column_name, congressional_district__null AS null_rows, congressional_district__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'partisanship_model' AS column_name, partisanship_model__null AS null_rows, partisanship_model__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'absentee_flag' AS column_name, absentee_flag__null AS null_rows, absentee_flag__empty AS empty_rows, n FROM t
    UNION ALL SELECT 'receive_ballot' AS column_name, receive_ballot__null AS null_rows, receive_ballot__empty AS empty_rows, n FROM t
)
