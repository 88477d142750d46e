-- Each fan's first record, with every word of the city capitalized.
SELECT * EXCLUDE (loaded_at) REPLACE (
    array_to_string(
        [
            if(part = 'of', part, upper(part[1]) || part[2:])
            FOR part IN regexp_extract_all(
                lower(regexp_replace(city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')),
                '\pL[\pL\pM]*|\PL+'
            )
        ],
        ''
    ) AS city
)
FROM first_fans
