-- The names that the control table selects, known or not.
SELECT DISTINCT trim(left(reportname, 50), ' ') AS report_name
FROM report_flags WHERE rtrim(data_flag, ' ') = 'X' AND report_name <> ''
