-- concentration_index: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
WITH bars AS (
    SELECT * REPLACE (CASE WHEN isnan(close) THEN NULL ELSE close END AS close) FROM market_prices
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
totals AS (
    SELECT portfolio_id, CAST(sum(CAST(CAST(market_value AS VARCHAR) AS DECIMAL(28,2))) AS DOUBLE) AS portfolio_value, count(*) AS lots
    FROM positions GROUP BY portfolio_id
),
weights AS (
    SELECT p.*, t.portfolio_value,
           CAST(round(CAST(CAST(p.market_value / NULLIF(t.portfolio_value, 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS weight_pct
    FROM positions p JOIN totals t ON p.portfolio_id IS NOT DISTINCT FROM t.portfolio_id
),
tw AS (
    SELECT portfolio_id, ticker, CAST(sum(CAST(CAST(weight_pct AS VARCHAR) AS DECIMAL(28,2))) AS DOUBLE) AS weight_pct, CAST(sum(CAST(CAST(market_value AS VARCHAR) AS DECIMAL(28,2))) AS DOUBLE) AS market_value
    FROM weights WHERE portfolio_id IS NOT NULL AND weight_pct IS NOT NULL
    GROUP BY portfolio_id, ticker
)
SELECT portfolio_id, tickers, hhi, 1 / NULLIF(hhi, 0) AS effective_holdings, largest_weight_pct
FROM (
    SELECT portfolio_id, count(*) AS tickers, CAST(sum(CAST(CAST((weight_pct / 100) * (weight_pct / 100) AS VARCHAR) AS DECIMAL(28,12))) AS DOUBLE) AS hhi,
           max((weight_pct / 100) * 100) AS largest_weight_pct
    FROM tw GROUP BY portfolio_id
)
