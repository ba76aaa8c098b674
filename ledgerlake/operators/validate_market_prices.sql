-- validate_market_prices: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
WITH bars AS (
    SELECT * REPLACE (CASE WHEN isnan(close) THEN NULL ELSE close END AS close) FROM market_prices
)
SELECT date, close, high, low, open, volume, adj_close, ticker, ingestion_timestamp,
       CASE WHEN row_number() OVER (PARTITION BY date, close, high, low, open, volume, adj_close, ticker, ingestion_timestamp) > 1 THEN 'duplicate'
            WHEN ingestion_timestamp < max(ingestion_timestamp) OVER (PARTITION BY ticker, date) THEN 'superseded'
            WHEN close IS NULL THEN 'missing_close'
            WHEN close <= 0 THEN 'nonpositive_close'
            WHEN high < low THEN 'high_below_low'
       END AS reason
FROM bars
