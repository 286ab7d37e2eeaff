"""Reusable job operators: functions that transform DataFrames or fit models on them."""
