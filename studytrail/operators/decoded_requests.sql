-- The good rows of request_lines, with the columns that the daily summary needs and all values.
WITH dump_lines AS (FROM request_lines WHERE table_name = 'requests')
SELECT value['id'] AS id, value['user_id'] AS user_id, value['course_id'] AS course_id,
       value['timestamp_day'] AS timestamp_day, list_sort(map_entries(value)) AS content, dump_seq
FROM {{good_lines}}
