SELECT * FROM expected_periods
