-- realised_gains: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
WITH latest AS (
    SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY recorded_at DESC) = 1
),
usable AS (
    SELECT *, upper(side) = 'BUY' AS bought, CAST(quantity AS DECIMAL(24, 9)) AS units
    FROM latest
    WHERE trade_date IS NOT NULL AND upper(side) IN ('BUY', 'SELL') AND ticker IS NOT NULL
      AND isfinite(quantity) AND quantity > 0 AND isfinite(price) AND price > 0
),
running AS (
    SELECT *, sum(CASE WHEN bought THEN units ELSE 0 END) OVER w AS b,
           sum(CASE WHEN bought THEN 0 ELSE units END) OVER w AS s
    FROM usable WINDOW w AS (PARTITION BY portfolio_id, ticker ORDER BY trade_date, trade_id)
),
covered AS (
    SELECT *, s - greatest(0, max(s - b) OVER w) AS m
    FROM running WINDOW w AS (PARTITION BY portfolio_id, ticker ORDER BY trade_date, trade_id)
),
sales AS (
    SELECT *, coalesce(lag(m) OVER (PARTITION BY portfolio_id, ticker ORDER BY trade_date, trade_id), 0) AS m0 FROM covered
),
costs AS (
    SELECT s.trade_id, sum((least(s.m, p.b) - greatest(s.m0, p.b - p.units)) * CAST(p.price AS DECIMAL(14, 6))) AS cost
    FROM sales s JOIN covered p
      ON s.portfolio_id IS NOT DISTINCT FROM p.portfolio_id AND s.ticker = p.ticker
     AND p.b - p.units < s.m AND p.b > s.m0
    WHERE NOT s.bought AND p.bought
    GROUP BY s.trade_id
)
SELECT trade_id, portfolio_id, ticker, trade_date, quantity,
       CAST(m - m0 AS DOUBLE) AS matched_quantity,
       CAST(round((m - m0) * CAST(price AS DECIMAL(14, 6)), 2) AS DOUBLE) AS proceeds,
       CAST(round(coalesce(cost, 0), 2) AS DOUBLE) AS cost_basis,
       CAST(round((m - m0) * CAST(price AS DECIMAL(14, 6)) - coalesce(cost, 0), 2) AS DOUBLE) AS realized_pnl
FROM sales LEFT JOIN costs USING (trade_id)
WHERE NOT bought
