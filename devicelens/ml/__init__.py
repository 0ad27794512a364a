"""Encoders, selectors, classifiers and tuning, fitted on DataFrames."""
