-- Datasets in the delivery manifest, one per name before the first dot.
SELECT split_part(file_name, '.', 1) AS table_name, count(*) AS n_files, max(published_at) AS last_published_at
FROM feed_files GROUP BY 1
