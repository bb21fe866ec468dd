-- Repeated report requests collapsed into distinct runs.
SELECT file_id, upper(account) AS account, as_of, title,
  arg_min(request_id, (epoch_us(requested_at), request_id)) AS first_request_id,
  count(*)::BIGINT AS request_count
FROM report_requests GROUP BY file_id, upper(account), as_of, title
