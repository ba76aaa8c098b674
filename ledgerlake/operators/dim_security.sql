-- dim_security: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
WITH dim_security AS (
    SELECT * FROM security_master
    QUALIFY row_number() OVER (PARTITION BY ticker
        ORDER BY security_name ASC NULLS LAST, sector ASC NULLS LAST, country ASC NULLS LAST,
                 currency ASC NULLS LAST, exchange ASC NULLS LAST) = 1
)
SELECT ticker, security_name, sector, country, currency, exchange FROM dim_security
