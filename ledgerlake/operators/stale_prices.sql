-- stale_prices: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
SELECT l.ticker, l.last_date, CAST(date_diff('day', l.last_date, DATE '2025-06-30') AS INTEGER) AS age_days,
       coalesce(h.n, 0) AS lots_held
FROM (SELECT ticker, max(date) AS last_date FROM market_prices WHERE date <= DATE '2025-06-30' GROUP BY ticker) l
LEFT JOIN (SELECT ticker, count(*) AS n FROM holdings GROUP BY ticker) h ON l.ticker = h.ticker
WHERE date_diff('day', l.last_date, DATE '2025-06-30') > 5
