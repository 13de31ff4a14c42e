-- Each word list entry cut to the span from its first letter to its last letter.
SELECT pos, regexp_extract(entry, '(?s)\pL(?:.*\pL)?', 0) AS stripped
FROM word_list
