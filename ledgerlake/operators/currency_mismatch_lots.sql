-- currency_mismatch_lots: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
SELECT h.lot_id, h.portfolio_id, h.ticker, h.currency AS lot_currency, m.currency AS security_currency
FROM holdings h JOIN security_master m ON h.ticker = m.ticker
WHERE h.ticker IS NOT NULL AND h.currency IS DISTINCT FROM m.currency
