-- price_corrections: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
WITH bars AS (
    SELECT * REPLACE (CASE WHEN isnan(close) THEN NULL ELSE close END AS close) FROM market_prices
)
SELECT ticker, date, count(*) AS deliveries,
       first(close ORDER BY ingestion_timestamp ASC) AS first_close, first(close ORDER BY ingestion_timestamp DESC) AS final_close,
       min(ingestion_timestamp) AS first_loaded, max(ingestion_timestamp) AS last_loaded
FROM bars GROUP BY ticker, date
HAVING count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) >= 2
