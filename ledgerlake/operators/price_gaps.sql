-- price_gaps: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
SELECT ticker, gap_start, gap_end, missing_days FROM (
    SELECT t.ticker, t.date AS gap_start,
           lead(t.date) OVER (PARTITION BY t.ticker ORDER BY t.date) AS gap_end,
           CAST(lead(c.i) OVER (PARTITION BY t.ticker ORDER BY t.date) - c.i - 1 AS INTEGER) AS missing_days
    FROM (SELECT DISTINCT ticker, date FROM market_prices) t
    JOIN (SELECT date, row_number() OVER (ORDER BY date) AS i FROM (SELECT DISTINCT date FROM market_prices)) c
      ON t.date = c.date
) WHERE missing_days >= 1
