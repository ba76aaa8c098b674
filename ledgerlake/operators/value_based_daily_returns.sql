-- value_based_daily_returns: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
WITH bars AS (
    SELECT * REPLACE (CASE WHEN isnan(close) THEN NULL ELSE close END AS close) FROM market_prices
),
resolved AS (
    SELECT * FROM bars
    QUALIFY row_number() OVER (PARTITION BY ticker, date
                               ORDER BY ingestion_timestamp DESC, close DESC NULLS LAST) = 1
),
latest AS (
    SELECT ticker, date AS latest_date, close AS latest_price FROM bars
    QUALIFY row_number() OVER (PARTITION BY ticker
                               ORDER BY date DESC, ingestion_timestamp DESC, close DESC NULLS LAST) = 1
),
lots AS (
    SELECT * REPLACE (CASE WHEN regexp_matches(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quantity,
                      CASE WHEN regexp_matches(regexp_replace(purchase_price, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(purchase_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS purchase_price)
    FROM holdings
),
positions AS (
    SELECT l.lot_id, l.portfolio_id, l.ticker, l.quantity, l.purchase_price, l.trade_date, l.currency,
           p.latest_price,
           CAST(round(CAST(CAST(l.quantity * p.latest_price AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS market_value,
           CAST(round(CAST(CAST(l.quantity * l.purchase_price AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS cost_basis,
           CAST(round(CAST(CAST(l.quantity * p.latest_price - l.quantity * l.purchase_price AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS unrealized_pnl
    FROM lots l JOIN latest p ON l.ticker = p.ticker
),
grid AS (
    SELECT c.ticker, c.date, r.close AS price
    FROM (SELECT t.ticker, d.date FROM (SELECT ticker, min(date) AS first_date FROM resolved GROUP BY ticker) t
          JOIN (SELECT DISTINCT date FROM market_prices) d ON d.date >= t.first_date) c
    ASOF JOIN resolved r ON c.ticker = r.ticker AND c.date >= r.date
),
hist AS (
    SELECT p.portfolio_id, g.date, CAST(round(sum(CAST(CAST(p.quantity AS VARCHAR) AS DECIMAL(20,6)) * CAST(CAST(g.price AS VARCHAR) AS DECIMAL(18,6))), 2) AS DOUBLE) AS market_value, count(*) AS priced_lots
    FROM positions p JOIN grid g ON p.ticker = g.ticker
    WHERE p.quantity IS NOT NULL AND g.price IS NOT NULL
    GROUP BY p.portfolio_id, g.date
)
SELECT portfolio_id, date, market_value, previous_value,
       (market_value / NULLIF(previous_value, 0) - 1) * 100 AS value_return_pct
FROM (SELECT *, lag(market_value) OVER (PARTITION BY portfolio_id ORDER BY date) AS previous_value FROM hist)
