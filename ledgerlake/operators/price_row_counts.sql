-- price_row_counts: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
SELECT ticker, count(*) AS bars FROM market_prices GROUP BY ticker
