SELECT DISTINCT * FROM rosters WHERE season = 2020
