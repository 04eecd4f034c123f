"""Monitoring reports for deciding which stored features to keep, fix or drop.

Each report covers all numeric features in one scan. NaN and infinite values are treated as missing.
"""
