-- Uses: feed_lines
SELECT
    feed,
    line_id,
    file_name,
    row_number() OVER (PARTITION BY feed, file_name ORDER BY line_id) AS line_number,
    line_text,
    if(json_valid(line_text), 'not_an_object', 'invalid_json') AS reason
FROM feed_lines
QUALIFY is_malformed
