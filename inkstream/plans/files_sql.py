"""Reference SQL for the file listing queries."""

_SEGMENTS = "(SELECT *, string_split(path, '/') AS segments FROM image_files)"

_FILES_IN_CLASS_FOLDERS = f"""
SELECT path, segments[1] AS root, segments[2] AS folder, segments[3] AS file_name, label, is_alias
FROM {_SEGMENTS} JOIN glyph_classes ON class_name = segments[2]
WHERE len(segments) = 3
"""

IMAGE_FOLDER_SCAN = f"""
SELECT path, segments[1] AS root, CASE WHEN len(segments) = 3 THEN segments[2] END AS folder,
       segments[-1] AS file_name, len(segments) = 3 AS placed, octet_length(content) AS size_bytes
FROM {_SEGMENTS}
"""

UNKNOWN_CLASS_AUDIT = f"""
SELECT segments[1] AS root, segments[2] AS entry, bool_or(len(segments) > 2) AS is_folder, count(*) AS n_files
FROM {_SEGMENTS} ANTI JOIN glyph_classes ON class_name = segments[2]
GROUP BY 1, 2
"""

CLASS_COUNTS = f"""
WITH files AS ({_FILES_IN_CLASS_FOLDERS}),
slots AS (SELECT root, count(*) AS total, unnest(range(39))::INT AS label FROM files GROUP BY root)
SELECT root, label, class_name, count(path) AS n_files, count(*) FILTER (files.is_alias) AS n_alias,
       count(path) / total AS share
FROM slots JOIN glyph_classes classes USING (label) LEFT JOIN files USING (root, label)
WHERE NOT classes.is_alias
GROUP BY root, label, class_name, total
"""

BATCH_ASSIGN = f"""
SELECT path, root, label, seq, seq // 64 AS batch_id, (seq % 64)::INT AS pos
FROM (
    SELECT *, row_number() OVER (PARTITION BY root ORDER BY folder, file_name) - 1 AS seq
    FROM ({_FILES_IN_CLASS_FOLDERS})
)
"""
