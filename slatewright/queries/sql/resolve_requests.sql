WITH defaulted AS (
    SELECT DISTINCT request_id, slate_id,
        coalesce(optimization_method, 'standard') AS method, coalesce(model_type, 'linear') AS model_type
    FROM lineup_requests
)
SELECT *,
    CASE
        WHEN method = 'vorp' THEN 'vorp'
        WHEN method = 'regression' AND model_type IN ('linear', 'polynomial', 'decision_tree', 'random_forest')
            THEN model_type
        ELSE 'standard'
    END AS objective,
    objective = 'standard' AND method <> 'standard' AS fell_back,
    (SELECT count(*) FROM parse_exclusions AS typed WHERE typed.request_id = defaulted.request_id) AS n_exclusions
FROM defaulted
