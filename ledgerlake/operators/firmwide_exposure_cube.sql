-- firmwide_exposure_cube: reference SQL (DuckDB dialect) over the raw input tables,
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
dim_security AS (
    SELECT * FROM security_master
    QUALIFY row_number() OVER (PARTITION BY ticker
        ORDER BY security_name ASC NULLS LAST, sector ASC NULLS LAST, country ASC NULLS LAST,
                 currency ASC NULLS LAST, exchange ASC NULLS LAST) = 1
)
SELECT CASE gid WHEN 0 THEN 'sector_country' WHEN 1 THEN 'sector' WHEN 2 THEN 'country' ELSE 'total' END AS level,
       sector, country, lots, market_value,
       CAST(round(CAST(CAST(market_value / NULLIF(max(CASE WHEN gid = 3 THEN market_value END) OVER (), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS share_pct
FROM (
    SELECT d.sector, d.country, CAST(GROUPING(d.sector, d.country) AS INTEGER) AS gid, count(*) AS lots,
           CAST(sum(CAST(CAST(p.market_value AS VARCHAR) AS DECIMAL(28,2))) AS DOUBLE) AS market_value
    FROM positions p LEFT JOIN dim_security d ON p.ticker = d.ticker
    GROUP BY CUBE (d.sector, d.country)
)
