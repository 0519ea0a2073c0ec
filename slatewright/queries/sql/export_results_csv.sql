SELECT * EXCLUDE (n_versions) FROM upsert_weekly_results WHERE season = 2019
