SELECT * FROM (SELECT (SELECT CAST(count(*) AS BIGINT) FROM dim_account) AS dim_rows,
                      (SELECT CAST(count(*) AS BIGINT) FROM expected_periods) AS expected_rows)
WHERE dim_rows <> expected_rows
