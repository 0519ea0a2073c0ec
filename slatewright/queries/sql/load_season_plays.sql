SELECT DISTINCT game_id, play_no, season, week, offense, defense, play_type, yards_to_goal,
    passer_id, rusher_id, receiver_id, complete, yards, touchdown, note
FROM plays
WHERE season = 2020
