WITH balances AS (
    SELECT product_variant_id, location_id, occurred_at, sum(sum(quantity)) OVER ledger AS balance,
        lead(occurred_at) OVER ledger AS next_at
    FROM stock_movements
    GROUP BY product_variant_id, location_id, occurred_at
    WINDOW ledger AS (PARTITION BY product_variant_id, location_id ORDER BY occurred_at)
),
runs AS (
    SELECT *, count(*) FILTER (balance > 0)
        OVER (PARTITION BY product_variant_id, location_id ORDER BY occurred_at) AS run
    FROM balances
)
SELECT product_variant_id, location_id, min(occurred_at) AS started_at,
    last(next_at ORDER BY occurred_at) AS ended_at, min(balance)::DECIMAL(28, 4) AS lowest_balance
FROM runs
WHERE balance <= 0
GROUP BY product_variant_id, location_id, run
