-- late_price_bars: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
SELECT ticker, date, ingestion_timestamp, lag_days FROM (
    SELECT ticker, date, ingestion_timestamp,
           CAST(date_diff('day', date, CAST(timezone('UTC', ingestion_timestamp) AS DATE)) AS INTEGER) AS lag_days
    FROM market_prices
) WHERE lag_days > 3
