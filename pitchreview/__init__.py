"""Spark-native ingest and reporting for challenges to ball and strike calls.

The package turns landed schedule pages, play-by-play feeds and leaderboard
CSV files into typed warehouse tables (games, challenges, leaderboard
snapshots) and reports overturn rates and distributions over them. Every
step is a DataFrame transformation; only ``plans`` and ``streaming`` write.
"""

__all__ = ["schemas"]
