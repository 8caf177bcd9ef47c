WITH headed AS (SELECT *, count(*) OVER (PARTITION BY layout) AS files FROM raw_texts WHERE len(header) > 0),
places AS (
    SELECT file_path, layout, files, folders[2] || '/' || folders[3] AS delivery,
        lower(strip_accents(unnest(header))) AS header_name, generate_subscripts(header, 1)::INT AS place
    FROM headed)
SELECT layout, header_name, count(DISTINCT file_path) AS files_with, max(files) - files_with AS files_without,
    min(delivery) AS first_delivery, max(delivery) AS last_delivery,
    min(place) AS min_position, max(place) AS max_position
FROM places
GROUP BY layout, header_name
