"""Operators: functions and fitted models that take DataFrames and return DataFrames."""
