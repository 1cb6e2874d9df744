-- June 2017 records with prior codes from the full history.
WITH r AS (
    SELECT record_id, pernr, work_state, loaded_at, job_code, effective_date FROM job_history
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at) = 1
),
v AS (
    SELECT record_id, pernr, work_state, loaded_at,
           trim(job_code, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS job_code,
           CASE WHEN regexp_matches(effective_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                THEN TRY_CAST(regexp_extract(effective_date, '([0-9]{4})$', 1) || '-'
                              || lpad(regexp_extract(effective_date, '^([0-9]{1,2})/', 1), 2, '0') || '-'
                              || lpad(regexp_extract(effective_date, '/([0-9]{1,2})/', 1), 2, '0') AS DATE) END AS effective_date
    FROM r
),
h AS (
    SELECT *, lag(job_code) OVER (PARTITION BY pernr ORDER BY effective_date, record_id) AS prior_job_code
    FROM v WHERE effective_date IS NOT NULL
)
SELECT record_id, pernr, job_code, prior_job_code, effective_date AS job_change_date
FROM h WHERE effective_date >= DATE '2017-06-01' AND effective_date < DATE '2017-07-01'
