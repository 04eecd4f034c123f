WITH stored AS (
    FROM (
        SELECT 'account' AS entity, count(COLUMNS(* EXCLUDE (account_id, timestamp)))
        FROM stored_features
    ) UNPIVOT (filled_cells FOR feature IN (COLUMNS(* EXCLUDE (entity))))
)
SELECT entity, feature, feature_template IS NOT NULL AS in_catalog, filled_cells
FROM feature_catalog
FULL JOIN stored USING (entity, feature)
WHERE (entity = 'account' AND feature_template IN ('support_calls_{time_window}', 'credit_use'))
    IS NOT TRUE
