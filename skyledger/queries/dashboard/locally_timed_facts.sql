-- The facts with a well-formed local time, and that time as `wall`.
SELECT *, try_strptime(left(timestamp_local, 19), '%Y-%m-%dT%H:%M:%S') AS wall
FROM ${finite_facts}
WHERE regexp_full_match(timestamp_local, '.{19}[+-]\d{4}')
  AND strftime(wall, '%Y-%m-%dT%H:%M:%S') = left(timestamp_local, 19)
