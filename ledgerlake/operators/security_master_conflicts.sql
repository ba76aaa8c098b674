-- security_master_conflicts: reference SQL (DuckDB dialect) over the raw input tables,
-- used by the tests to check the Spark job of the same name.
SELECT a.ticker, a.records, d.distinct_records, a.sectors, a.has_null_sector
FROM (SELECT ticker, count(*) AS records,
             coalesce(list_sort(list(DISTINCT sector) FILTER (WHERE sector IS NOT NULL)), []) AS sectors,
             bool_or(sector IS NULL) AS has_null_sector
      FROM security_master WHERE ticker IS NOT NULL GROUP BY ticker) a
JOIN (SELECT ticker, count(*) AS distinct_records FROM (SELECT DISTINCT * FROM security_master) WHERE ticker IS NOT NULL GROUP BY ticker) d
  ON a.ticker = d.ticker
WHERE a.records >= 2
