-- Every recipient address checked for shape and repeats.
WITH a AS (
  SELECT account, to_addresses, generate_subscripts(to_addresses, 1) AS position, unnest(to_addresses) AS address
  FROM recipients
)
SELECT account, position::INTEGER AS position, address,
  (len(string_split(address, '@')) = 2 AND NOT regexp_matches(address, '{WS}')
   AND string_split(address, '@')[1] <> '' AND regexp_full_match(string_split(address, '@')[2], '.+\..+')) AS valid,
  list_contains(list_transform(to_addresses[1:position - 1], lambda x: lower(x)), lower(address)) AS repeated
FROM a
UNION ALL
SELECT account, NULL, NULL, NULL, NULL FROM recipients WHERE len(to_addresses) = 0
