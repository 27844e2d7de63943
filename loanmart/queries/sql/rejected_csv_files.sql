SELECT file_id, coalesce(array_to_string(missing, ','), '') AS missing,
       coalesce(array_to_string(repeated, ','), '') AS repeated
FROM csv_files WHERE len(missing || repeated) > 0
