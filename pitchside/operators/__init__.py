"""DataFrame -> DataFrame operators of the match-analytics jobs."""
