-- with: csv_columns, csv_cells
WITH counted AS (
    SELECT h.*, count(text) AS filled, count(DISTINCT text) AS distinct_count,
        count(as_boolean) AS boolean_count, count(as_integer) AS integer_count,
        count(*) FILTER (is_number) AS number_count, count(as_date) AS date_count,
        count(as_timestamp) AS timestamp_count,
        max(abs(as_integer::DECIMAL(20, 0))) AS max_magnitude, max(length(text))::INT AS max_length
    FROM csv_columns h
    LEFT JOIN csv_cells USING (file_id, ordinal)
    GROUP BY ALL
),
sizes AS (SELECT file_id, count(*) AS records FROM export_records GROUP BY ALL)
SELECT counted.*, coalesce(records, 0) AS record_count, record_count - filled AS blank_count,
    regexp_matches(
        lower(source_name),
        'cpf|cnpj|tax_id|phone|telefone|barcode|ean|zip|postal_code|cep|document|nfe_access_key|rg'
    ) AS name_hint
FROM counted
LEFT JOIN sizes USING (file_id)
