-- adjust_prices: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
WITH bars AS (
    SELECT * REPLACE (CASE WHEN isnan(close) THEN NULL ELSE close END AS close) FROM market_prices
)
SELECT date,
       CASE WHEN adj_close IS NOT NULL THEN adj_close ELSE close END AS close,
       CASE WHEN adj_close IS NOT NULL THEN high * (adj_close / NULLIF(close, 0)) ELSE high END AS high,
       CASE WHEN adj_close IS NOT NULL THEN low * (adj_close / NULLIF(close, 0)) ELSE low END AS low,
       CASE WHEN adj_close IS NOT NULL THEN open * (adj_close / NULLIF(close, 0)) ELSE open END AS open,
       volume, adj_close, ticker, ingestion_timestamp
FROM bars
