-- Each distinct version of a CSV file in a platform's folder.
SELECT DISTINCT file_path, file_version, split_part(file_path, '/', 2) AS platform,
       replace(content, chr(65279), '') AS content
FROM spend_files
WHERE (file_path LIKE 'spend/meta/%' OR file_path LIKE 'spend/pinterest/%') AND file_path ILIKE '%.csv'
