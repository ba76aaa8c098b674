-- base_currency_valuation: reference SQL (DuckDB dialect) over the raw input tables,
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
dim AS (
    SELECT * FROM security_master
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY security_name NULLS LAST, sector NULLS LAST, country NULLS LAST,
                               currency NULLS LAST, exchange NULLS LAST) = 1
),
fx AS (
    SELECT currency, date, usd_rate AS rate FROM (
        SELECT * FROM fx_rates QUALIFY row_number() OVER (PARTITION BY currency, date ORDER BY ingestion_timestamp DESC) = 1)
    WHERE isfinite(usd_rate) AND usd_rate > 0 AND currency <> 'USD'
),
last_fx AS (
    SELECT currency, arg_max(rate, date) AS rate FROM fx GROUP BY currency UNION ALL SELECT 'USD', 1.0
),
totals AS (
    SELECT p.portfolio_id, d.currency, CAST(sum(CAST(p.market_value AS DECIMAL(28, 2))) AS DOUBLE) AS local_value
    FROM positions p LEFT JOIN dim d USING (ticker) WHERE p.portfolio_id IS NOT NULL GROUP BY ALL
),
valued AS (
    SELECT t.*, r.rate / (SELECT rate FROM last_fx WHERE currency = 'EUR') AS fx_rate
    FROM totals t LEFT JOIN last_fx r USING (currency)
),
summed AS (
    SELECT *, sum(local_value * fx_rate) OVER (PARTITION BY portfolio_id) AS total FROM valued
)
SELECT portfolio_id, currency, local_value, fx_rate,
       CAST(round(CAST(CAST(local_value * fx_rate AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS base_value,
       CAST(round(CAST(CAST(total AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS portfolio_base_value,
       CASE WHEN total <> 0 THEN CAST(round(CAST(CAST(local_value * fx_rate / total * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS currency_weight_pct
FROM summed
