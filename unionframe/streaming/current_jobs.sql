-- Each person's record with the latest valid M/d/yyyy effective date, ties
-- to the greater record id, with that record's load time.
WITH v AS (
    SELECT pernr, record_id,
           trim(job_code, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS job_code,
           CASE WHEN regexp_matches(effective_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                THEN TRY_CAST(regexp_extract(effective_date, '([0-9]{4})$', 1) || '-'
                              || lpad(regexp_extract(effective_date, '^([0-9]{1,2})/', 1), 2, '0') || '-'
                              || lpad(regexp_extract(effective_date, '/([0-9]{1,2})/', 1), 2, '0') AS DATE) END AS effective_date,
           loaded_at
    FROM job_history
)
SELECT pernr, record_id, job_code, effective_date, loaded_at FROM v
WHERE effective_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pernr ORDER BY effective_date DESC, record_id DESC) = 1
