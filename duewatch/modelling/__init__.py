"""Boosted-tree models of late payment: fitting, tuning, feature selection and explanation."""
