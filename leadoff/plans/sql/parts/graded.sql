SELECT * FROM forecast_log WHERE p_run BETWEEN 0 AND 1 AND actual IN (0, 1)
