WITH hits AS (
    SELECT 'core' AS search_name, *
    FROM feature_catalog
    WHERE entity = 'account' AND list_contains(tags, 'core')
    UNION ALL
    SELECT 'contact', *
    FROM feature_catalog
    WHERE entity = 'account' AND time_window IN ('30d', '90d')
        AND feature_template IN ('login_count_{time_window}', 'support_calls_{time_window}')
    UNION ALL
    SELECT 'narrow', *
    FROM feature_catalog
    WHERE entity = 'account' AND feature_template IN ('balance_avg_{time_window}', 'credit_use')
        AND category IN ('balances', 'credit') AND time_window = '14d'
        AND (list_contains(tags, 'money') OR list_contains(tags, 'risk'))
    UNION ALL
    SELECT 'visitor', * FROM feature_catalog WHERE entity = 'visitor'
)
SELECT search_name, entity, feature, description, feature_template, category, time_window FROM hits
