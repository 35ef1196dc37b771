"""Composed jobs: the bronze, silver and gold layers, training and scoring runs."""
