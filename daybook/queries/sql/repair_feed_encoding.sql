-- Works on the bytes in hexadecimal: "whole" matches one UTF-8 character, "broken" one maximal
-- invalid subpart, and "high" lists cp1252's characters for the bytes 80 to 9F.
WITH patterns(whole, broken, high) AS (
    VALUES ('[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|E[1-9A-CEF][89AB].|ED[89].)[89AB].'
                || '|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].[89AB].',
            'E0[AB].|E[1-9A-CEF][89AB].|ED[89].|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].)?|..',
            '€�‚ƒ„…†‡ˆ‰Š‹Œ�Ž��‘’“”•–—˜™š›œ�žŸ')
), checked AS (
    SELECT *, try(decode(raw_line)) AS as_utf8,
           bool_and(try(decode(raw_line)) IS NOT NULL) OVER (PARTITION BY file_id) AS file_is_utf8
    FROM feed_lines
)
SELECT row_pos, file_id, as_utf8 IS NOT NULL AS valid_utf8,
       CASE WHEN file_is_utf8 THEN 'utf-8' ELSE 'cp1252' END AS encoding,
       CASE WHEN file_is_utf8 OR as_utf8 = '' THEN as_utf8 ELSE array_to_string(
           [CASE WHEN code BETWEEN 128 AND 159 THEN high[code - 127] ELSE chr(code) END
            FOR code IN [CAST('0x' || byte AS INTEGER) FOR byte IN regexp_extract_all(hex(raw_line), '..')]],
           '') END AS fallback_text,
       CASE WHEN as_utf8 IS NOT NULL THEN as_utf8 ELSE array_to_string(
           [coalesce(try(decode(unhex(piece))), chr(65533))
            FOR piece IN regexp_extract_all(hex(raw_line), whole || '|' || broken)],
           '') END AS replaced_text
FROM checked, patterns
