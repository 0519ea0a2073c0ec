SELECT DISTINCT * FROM player_stats WHERE season = 2020
