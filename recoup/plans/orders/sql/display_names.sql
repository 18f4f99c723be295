-- The display name of every staff address, capitalised one character at a time.
WITH addresses AS (
    SELECT verifiedby AS address FROM shipments UNION SELECT entryby FROM chargebacks
),
spelt AS (
    SELECT address, string_split(lower(split_part(address, '@', 1)), '') AS letters FROM addresses
),
capitalised AS (
    SELECT
        address,
        array_to_string(list_transform(letters, lambda letter, place: if(
            place > 1 AND regexp_matches(letters[place - 1], '[\p{L}\p{N}]'), letter, upper(letter)
        )), '') AS local_part
    FROM spelt
    WHERE address IS NOT NULL
)
SELECT
    address,
    coalesce(
        (SELECT min(label) FROM lookups WHERE kind = 'alias' AND code = trim(local_part, ' ')),
        array_to_string(string_split(local_part, '.')[1:2], ' ')
    ) AS display_name
FROM capitalised
