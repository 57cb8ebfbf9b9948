WITH RECURSIVE contacts AS (
    SELECT id, 'tax id' AS kind, regexp_replace(tax_id, '[^0-9]', '', 'g') AS value FROM customers
    UNION ALL SELECT id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM customers
    UNION ALL SELECT id, 'email', lower(trim(email, ' ')) FROM customers WHERE email LIKE '%@%'
),
links AS (
    SELECT a.id AS source, b.id AS target
    FROM contacts a
    JOIN contacts b USING (kind, value)
    WHERE value <> ''
),
reach(id, reached) AS (
    SELECT id, id FROM customers
    UNION SELECT id, target FROM reach JOIN links ON source = reached
)
SELECT id AS customer_id, min(reached) AS cluster_id,
    count(*) OVER (PARTITION BY min(reached)) AS cluster_size
FROM reach
GROUP BY id
