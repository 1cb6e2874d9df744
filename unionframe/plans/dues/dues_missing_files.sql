-- Expected pay cycles per unit without loaded rows, with the latest loaded cycle before each.
WITH files AS (SELECT DISTINCT pay_unit, dues_cycle, file_name FROM dues_lines),
loaded AS (
    SELECT pay_unit, dues_cycle, count(*) AS records, CAST(sum(paid_dues) AS DECIMAL(29,2)) AS paid
    FROM dues_rows JOIN files USING (file_name) GROUP BY ALL
),
months AS (
    SELECT strftime(unnest(generate_series(strptime(min(dues_cycle)[1:6] || '01', '%Y%m%d'), strptime(max(dues_cycle)[1:6] || '01', '%Y%m%d'), INTERVAL 1 MONTH)), '%Y%m') AS month
    FROM files
),
expected AS (
    SELECT u.pay_unit, month || '_' || part AS dues_cycle
    FROM (SELECT pay_unit, min(dues_cycle) AS first FROM files GROUP BY pay_unit) u, months, (VALUES ('1'), ('2')) p(part)
    WHERE month || '_' || part BETWEEN u.first AND (SELECT max(dues_cycle) FROM files)
),
owed AS (SELECT * FROM expected ANTI JOIN loaded USING (pay_unit, dues_cycle)),
arrived AS (SELECT pay_unit, dues_cycle, count(*) AS files FROM files GROUP BY ALL)
SELECT o.pay_unit, o.dues_cycle, CASE WHEN a.files > 0 THEN 'rejected' ELSE 'missing' END AS status, coalesce(a.files, 0) AS files,
       l.dues_cycle AS last_loaded_cycle, l.records AS last_records, l.paid AS last_paid_dues
FROM owed o LEFT JOIN arrived a USING (pay_unit, dues_cycle) ASOF LEFT JOIN loaded l ON l.pay_unit = o.pay_unit AND l.dues_cycle < o.dues_cycle
