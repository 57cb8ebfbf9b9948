-- with: csv_fields
SELECT *,
    CASE WHEN lower(text) IN ('true', 'yes', 't', '1') THEN true
        WHEN lower(text) IN ('false', 'no', 'f', '0') THEN false END AS as_boolean,
    if(text SIMILAR TO '[+-]?\d+', try_cast(text AS BIGINT), NULL) AS as_integer,
    as_integer IS NOT NULL
        OR text SIMILAR TO '[+-]?((\d+\.\d*|\.\d+)([eE][+-]?\d+)?|\d+[eE][+-]?\d+)' AS is_number,
    if(is_number, try_cast(text AS DECIMAL(18, 4)), NULL) AS as_amount,
    if(
        text SIMILAR TO '\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}' AND NOT contains(text, '0000'),
        try_strptime(text, ['%Y-%m-%d', '%d/%m/%Y'])::DATE, NULL
    ) AS as_date,
    if(
        text SIMILAR TO '(\d{4}-\d\d?-\d\d?[ T]|\d\d?/\d\d?/\d{4} )\d\d?:\d\d?:\d\d?'
            AND NOT contains(text, '0000'),
        try_strptime(text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%d/%m/%Y %H:%M:%S']), NULL
    ) AS as_timestamp
FROM csv_fields
WHERE record_id IS NOT NULL
