-- as_of_positions: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
WITH bars AS (
    SELECT * REPLACE (CASE WHEN isnan(close) THEN NULL ELSE close END AS close) FROM market_prices
),
lots AS (
    SELECT * REPLACE (CASE WHEN regexp_matches(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quantity,
                      CASE WHEN regexp_matches(regexp_replace(purchase_price, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(purchase_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS purchase_price)
    FROM holdings
),
asof_prices AS (
    SELECT ticker, date AS price_date, close AS price FROM bars WHERE date <= DATE '2024-12-31'
    QUALIFY row_number() OVER (PARTITION BY ticker
                               ORDER BY date DESC, ingestion_timestamp DESC, close DESC NULLS LAST) = 1
)
SELECT l.lot_id, l.portfolio_id, l.ticker, l.quantity, a.price_date, a.price,
       CAST(round(CAST(CAST(l.quantity * a.price AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS market_value
FROM lots l JOIN asof_prices a ON l.ticker = a.ticker
