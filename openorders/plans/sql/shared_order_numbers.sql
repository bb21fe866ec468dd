-- Order numbers whose lines carry two or more accounts.
WITH la AS (
  SELECT l.row_id, coalesce(l.order_number, '') AS order_key, upper(r.account) AS account
  FROM export_lines l JOIN recipients r ON contains(upper(coalesce(l.merchant_id, '')), upper(r.account))
  WHERE coalesce(l.order_number, '') <> ''
)
SELECT order_key AS order_number, list_sort(list(DISTINCT account)) AS accounts, count(DISTINCT row_id)::BIGINT AS line_count
FROM la GROUP BY order_key HAVING count(DISTINCT account) >= 2
