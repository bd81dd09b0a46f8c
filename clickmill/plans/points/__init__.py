"""Fit, tune, apply and evaluate logistic regression on labelled points with three features."""
