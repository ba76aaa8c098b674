-- unpriced_lots: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
SELECT h.lot_id, h.portfolio_id, h.ticker, p.ticker AS near_match
FROM holdings h
LEFT JOIN (SELECT DISTINCT ticker FROM market_prices) p
       ON upper(regexp_replace(h.ticker, '^\s+|\s+$', '', 'g')) = p.ticker
WHERE h.ticker IS NULL OR h.ticker NOT IN (SELECT ticker FROM market_prices)
