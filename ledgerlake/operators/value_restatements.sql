-- value_restatements: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
WITH bounds AS (SELECT min(date) AS first, max(date) AS last FROM market_prices),
months AS (
    SELECT DISTINCT last_day(CAST(d AS DATE)) AS m
    FROM bounds, generate_series(first, last, INTERVAL 1 DAY) AS s(d) WHERE last_day(CAST(d AS DATE)) <= last
),
views AS (
    SELECT m, 'reported' AS v, CAST(m + 2 AS TIMESTAMP) AT TIME ZONE 'UTC' AS cut FROM months
    UNION ALL SELECT m, 'restated', TIMESTAMPTZ '9999-01-01' FROM months
),
known_trades AS (
    SELECT w.m, w.v, t.* FROM views w JOIN trades t ON t.recorded_at < w.cut
    QUALIFY row_number() OVER (PARTITION BY w.m, w.v, t.trade_id ORDER BY t.recorded_at DESC) = 1
),
held AS (
    SELECT m, v, portfolio_id, ticker, sum(CASE WHEN upper(side) = 'BUY' THEN 1 ELSE -1 END * CAST(quantity AS DECIMAL(20, 9))) AS units
    FROM known_trades
    WHERE trade_date <= m AND upper(side) IN ('BUY', 'SELL') AND ticker IS NOT NULL
      AND isfinite(quantity) AND quantity > 0 AND isfinite(price) AND price > 0
    GROUP BY ALL
),
known_bars AS (
    SELECT w.m, w.v, b.ticker, b.date, CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close
    FROM views w JOIN market_prices b ON b.ingestion_timestamp < w.cut AND b.date <= w.m
    QUALIFY row_number() OVER (PARTITION BY w.m, w.v, b.ticker, b.date ORDER BY b.ingestion_timestamp DESC,
                               CASE WHEN isnan(b.close) THEN NULL ELSE b.close END DESC NULLS LAST) = 1
),
last_close AS (
    SELECT m, v, ticker, arg_max(close, date) AS p FROM known_bars WHERE close > 0 GROUP BY ALL
),
worth AS (
    SELECT m, v, portfolio_id, round(sum(CAST(units AS DECIMAL(20, 6)) * CAST(p AS DECIMAL(14, 6))), 2) AS total
    FROM held JOIN last_close USING (m, v, ticker) GROUP BY ALL
),
pairs AS (
    SELECT m, portfolio_id, coalesce(max(total) FILTER (v = 'reported'), 0) AS reported, coalesce(max(total) FILTER (v = 'restated'), 0) AS restated
    FROM worth GROUP BY ALL
)
SELECT m AS month_end, portfolio_id, CAST(reported AS DOUBLE) AS reported_value, CAST(restated AS DOUBLE) AS restated_value
FROM pairs WHERE reported <> restated
