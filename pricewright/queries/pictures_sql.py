"""DuckDB reference SQL for the image file listing query."""

LIST_IMAGE_FILES = r"""
SELECT substr(file_path, 7) AS file_name,
       try_cast(regexp_extract(file_name, '^([0-9]+)\.[^.]*$', 1) AS BIGINT) AS sample_id,
       octet_length(content) AS n_bytes
FROM image_files
WHERE regexp_full_match(file_path, 'by_id/[^/]*\.(?i:jpg|jpeg|png)')
"""
