"""Serve a saved product recommender: recommendations, cold-start handling and monitoring."""
