"""Column-level formulas: functions from Column to Column, built on Spark builtins."""
