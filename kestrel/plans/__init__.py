"""Whole jobs per domain: movies, ratings, link graph, people, text, rating model."""
