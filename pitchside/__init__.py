"""pitchside: point-in-time football match analytics on Spark.

The library turns landed match files, leaderboards, squad files and scraped
logs into typed tables, builds pre-match features (lagged exponential form,
head-to-head records, rest days, referee tendencies, squad health, market
probabilities), trains and evaluates outcome models on chronological splits
and scores whole tables of upcoming fixtures.  Every job is a DataFrame plan;
nothing is collected to the Spark driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
