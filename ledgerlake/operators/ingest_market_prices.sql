-- ingest_market_prices: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
WITH bars AS (
    SELECT * REPLACE (CASE WHEN isnan(close) THEN NULL ELSE close END AS close) FROM market_prices
)
SELECT date, close, high, low, open, volume, adj_close, ticker,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS ingestion_timestamp
FROM bars WHERE date > DATE '2024-06-30' AND date <= DATE '2025-06-30'
