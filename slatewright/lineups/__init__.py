"""Lineup selection: Spark prunes each pool to a shortlist, then an exact search finds its best lineups."""
