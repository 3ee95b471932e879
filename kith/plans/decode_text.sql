-- Each file's bytes as UTF-8 text when valid, else as Latin-1 (one character per byte).
WITH h AS (SELECT url, fetched_at, content, regexp_extract_all(hex(content), '..') AS hex_bytes FROM book_files)
SELECT url, fetched_at,
       coalesce(try(decode(content)),
                array_to_string(list_transform(hex_bytes, lambda b: chr(CAST('0x' || b AS INTEGER))), '')) AS text
FROM h
