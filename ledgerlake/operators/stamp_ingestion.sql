-- stamp_ingestion: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
SELECT * REPLACE (TIMESTAMPTZ '2025-07-01 00:00:00+00' AS ingestion_timestamp) FROM market_prices
