-- Files, records and money of each loaded unit and cycle, under its export folder's name.
SELECT '20190701_payroll_' || f.pay_unit || '_dues_' || f.dues_cycle || '_postgres.csv' AS folder, pu, time_period, cycle,
       count(DISTINCT file_name) AS files, count(*) AS records,
       CAST(sum(paid_dues) AS DECIMAL(29,2)) AS paid_dues_total, CAST(sum(biweekly_wage) AS DECIMAL(29,2)) AS biweekly_wage_total
FROM dues_rows JOIN (SELECT DISTINCT file_name, pay_unit, dues_cycle FROM dues_lines) f USING (file_name) GROUP BY ALL
