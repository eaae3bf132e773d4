-- Uses: feed_lines
SELECT
    feed,
    file_name,
    count(*) AS total_lines,
    count(*) FILTER (is_blank) AS blank_lines,
    count(*) FILTER (is_malformed) AS malformed_lines,
    if(malformed_lines > 0, 'rejected', 'landed') AS status,
    if(malformed_lines > 0, 0, count(record)) AS landed_rows
FROM feed_lines
GROUP BY feed, file_name
