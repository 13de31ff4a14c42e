-- Word list entries in list order, trimmed of surrounding Unicode whitespace.
SELECT pos,
       regexp_replace(
           entry,
           '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS entry
FROM word_list
