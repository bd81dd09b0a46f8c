"""Recommenders and classifiers: fitting, scoring, saving and loading."""
