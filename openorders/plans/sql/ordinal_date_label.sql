-- Ordinal date label and title line of every report request.
SELECT request_id, CAST(day(as_of) AS VARCHAR) || CASE WHEN day(as_of) BETWEEN 11 AND 13 THEN 'th' WHEN day(as_of) % 10 = 1 THEN 'st' WHEN day(as_of) % 10 = 2 THEN 'nd' WHEN day(as_of) % 10 = 3 THEN 'rd' ELSE 'th' END || ' ' || strftime(as_of, '%b') || ' -' || strftime(as_of, '%Y') AS label, title || ' - ' || CAST(day(as_of) AS VARCHAR) || CASE WHEN day(as_of) BETWEEN 11 AND 13 THEN 'th' WHEN day(as_of) % 10 = 1 THEN 'st' WHEN day(as_of) % 10 = 2 THEN 'nd' WHEN day(as_of) % 10 = 3 THEN 'rd' ELSE 'th' END || ' ' || strftime(as_of, '%b') || ' -' || strftime(as_of, '%Y') AS title_line
FROM report_requests
