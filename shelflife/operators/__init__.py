"""Reports, checks and planning operators: functions from ``Tables`` to DataFrames."""
