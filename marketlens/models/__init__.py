"""Repeat-buyer models: preparation, logistic regression, forests and evaluation."""
