-- validate_holdings: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
SELECT lot_id, portfolio_id, ticker, CASE WHEN regexp_matches(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quantity,
       CASE WHEN regexp_matches(regexp_replace(purchase_price, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(purchase_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS purchase_price, trade_date, currency,
       CASE WHEN (portfolio_id IS NULL OR regexp_replace(portfolio_id, '^\s+|\s+$', '', 'g') = '') OR (ticker IS NULL OR regexp_replace(ticker, '^\s+|\s+$', '', 'g') = '') THEN 'missing_key'
            WHEN NOT (quantity IS NOT NULL AND regexp_matches(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN 'bad_quantity'
            WHEN NOT (purchase_price IS NOT NULL AND regexp_matches(regexp_replace(purchase_price, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN 'bad_price'
            WHEN row_number() OVER (PARTITION BY lot_id, portfolio_id, ticker, quantity, purchase_price, trade_date, currency) > 1 THEN 'duplicate'
       END AS reason
FROM holdings
