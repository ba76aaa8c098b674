-- benchmark_attribution: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
WITH bars AS (
    SELECT * REPLACE (CASE WHEN isnan(close) THEN NULL ELSE close END AS close) FROM market_prices
),
lots AS (
    SELECT * REPLACE (CASE WHEN regexp_matches(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quantity,
                      CASE WHEN regexp_matches(regexp_replace(purchase_price, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(purchase_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS purchase_price)
    FROM holdings
),
dim AS (
    SELECT * FROM security_master
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY security_name NULLS LAST, sector NULLS LAST, country NULLS LAST,
                               currency NULLS LAST, exchange NULLS LAST) = 1
),
p0 AS (
    SELECT ticker, close AS p FROM bars WHERE date <= DATE '2024-12-31'
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, ingestion_timestamp DESC, close DESC NULLS LAST) = 1
),
p1 AS (
    SELECT ticker, close AS p FROM bars WHERE date <= DATE '2025-06-30'
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, ingestion_timestamp DESC, close DESC NULLS LAST) = 1
),
valued AS (
    SELECT l.portfolio_id, d.sector, CAST(round(CAST(CAST(l.quantity * p0.p AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS v0,
           CAST(round(CAST(CAST(l.quantity * p1.p AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS v1
    FROM lots l JOIN p0 USING (ticker) JOIN p1 USING (ticker) LEFT JOIN dim d USING (ticker)
    WHERE l.portfolio_id IS NOT NULL AND l.quantity * p0.p IS NOT NULL AND l.quantity * p1.p IS NOT NULL
),
own AS (
    SELECT portfolio_id, sector, sum(CAST(v0 AS DECIMAL(28, 2)))::DOUBLE AS v0, sum(CAST(v1 AS DECIMAL(28, 2)))::DOUBLE AS v1
    FROM valued GROUP BY ALL
),
book AS (
    SELECT sector, sum(CAST(v0 AS DECIMAL(28, 2)))::DOUBLE AS s0, sum(CAST(v1 AS DECIMAL(28, 2)))::DOUBLE AS s1 FROM own GROUP BY ALL
),
benchmark AS (
    SELECT sector, s0 / sum(s0) OVER () AS w_b, s1 / s0 - 1 AS q, sum(s1) OVER () / sum(s0) OVER () - 1 AS b FROM book
),
portfolios AS (
    SELECT portfolio_id, sum(CAST(v0 AS DECIMAL(28, 2)))::DOUBLE AS total FROM own GROUP BY ALL HAVING sum(v0) > 0
),
grid AS (
    SELECT p.portfolio_id, m.*, coalesce(o.v0 / p.total, 0) AS w, CASE WHEN coalesce(o.v0, 0) = 0 THEN m.q ELSE o.v1 / o.v0 - 1 END AS r
    FROM portfolios p CROSS JOIN benchmark m
    LEFT JOIN own o ON o.portfolio_id = p.portfolio_id AND o.sector IS NOT DISTINCT FROM m.sector
)
SELECT portfolio_id, sector, CAST(round(CAST(CAST((w - w_b) * (q - b) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS allocation_pct,
       CAST(round(CAST(CAST(w_b * (r - q) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS selection_pct,
       CAST(round(CAST(CAST((w - w_b) * (r - q) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS interaction_pct
FROM grid
