-- All Unicode white space characters as one text.
SELECT string_agg(chr(code::INTEGER), '')
FROM range(1, 12289) AS codes(code)
WHERE regexp_matches(chr(code::INTEGER), '[\t\n\v\f\r\x{85}\pZ]')
