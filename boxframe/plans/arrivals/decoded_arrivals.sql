-- Every label notice with its key decoded. A '%' that starts no escape is first escaped itself.
WITH pieces AS (SELECT *, string_split(replace(object_key, '+', ' '), '%') AS parts FROM label_arrivals)
SELECT
    * EXCLUDE (parts),
    url_decode(concat(
        parts[1],
        array_to_string([if(regexp_matches(part, '^[0-9A-Fa-f]{2}'), '%', '%25') || part FOR part IN parts[2:]], '')
    )) AS label_key
FROM pieces
