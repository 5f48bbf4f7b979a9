SELECT file_name, modified_at, coalesce(strlen(content), 0) AS size_bytes,
       file_name LIKE '%.json' AND modified_at < TIMESTAMPTZ '2025-10-05 00:00:00+00' AS removed
FROM archive_files
