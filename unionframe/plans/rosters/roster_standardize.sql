-- Per roster row: title-cased names, canonical member status, the first
-- number in the pay text, M/d/yyyy or yyyy-MM-dd dates, zero-padded ZIPs.
SELECT employer_code, submitted_on, id_value,
       nullif(array_to_string(list_transform(regexp_extract_all(regexp_replace(trim(first_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '\pL+|[^\pL]+'), lambda p: CASE WHEN regexp_matches(p, '^\pL') THEN upper(p[1]) || lower(p[2:]) ELSE p END), ''), '') AS first_name,
       nullif(array_to_string(list_transform(regexp_extract_all(regexp_replace(trim(middle_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '\pL+|[^\pL]+'), lambda p: CASE WHEN regexp_matches(p, '^\pL') THEN upper(p[1]) || lower(p[2:]) ELSE p END), ''), '') AS middle_name,
       nullif(array_to_string(list_transform(regexp_extract_all(regexp_replace(trim(last_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' {2,}', ' ', 'g'), '\pL+|[^\pL]+'), lambda p: CASE WHEN regexp_matches(p, '^\pL') THEN upper(p[1]) || lower(p[2:]) ELSE p END), ''), '') AS last_name,
       CASE lower(trim(member_status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '))
            WHEN 'active' THEN 'Active' WHEN 'afp' THEN 'AFP' WHEN 'non-member' THEN 'Non-Member' END AS member_status,
       TRY_CAST(nullif(regexp_extract(rate_of_pay, '([0-9]+(\.[0-9]+)?|\.[0-9]+)', 1), '') AS DECIMAL(10,2)) AS rate_of_pay,
       coalesce(
           CASE WHEN regexp_matches(hire_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN TRY_CAST(regexp_extract(hire_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(hire_date, '^([0-9]{1,2})/', 1), 2, '0') || '-' || lpad(regexp_extract(hire_date, '/([0-9]{1,2})/', 1), 2, '0') AS DATE) END,
           CASE WHEN regexp_matches(hire_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(hire_date AS DATE) END) AS hire_date,
       coalesce(
           CASE WHEN regexp_matches(birth_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN TRY_CAST(regexp_extract(birth_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(birth_date, '^([0-9]{1,2})/', 1), 2, '0') || '-' || lpad(regexp_extract(birth_date, '/([0-9]{1,2})/', 1), 2, '0') AS DATE) END,
           CASE WHEN regexp_matches(birth_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(birth_date AS DATE) END) AS birth_date,
       CASE WHEN regexp_matches(trim(zip), '^[0-9]{3,4}$') THEN lpad(trim(zip), 5, '0') ELSE trim(zip) END AS zip
FROM employer_roster
