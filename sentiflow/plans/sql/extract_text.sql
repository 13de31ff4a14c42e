-- Post text: comma fields six onward joined by single spaces ('' below six fields).
SELECT file_name,
       line_no,
       CASE WHEN len(string_split(value, ',')) < 6 THEN ''
            ELSE array_to_string(string_split(value, ',')[6:], ' ') END AS text
FROM raw_posts
