"""DataFrame transformations for player lists, requests, saved lineups and game history."""
