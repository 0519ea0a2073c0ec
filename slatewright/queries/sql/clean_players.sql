SELECT slate_id, row_ord, position, name, team, salary, avg_points
FROM listed_players
WHERE available AND salary IS NOT NULL AND avg_points IS NOT NULL
