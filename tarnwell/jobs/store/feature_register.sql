WITH expanded AS (
    SELECT
        *,
        replace(feature_template, '{time_window}', time_window) AS feature,
        replace(description_template, '{time_window}', time_window) AS description
    FROM feature_specs, (VALUES ('14d'), ('30d'), ('90d')) AS w(time_window)
    WHERE contains(feature_template, '{time_window}')
    UNION ALL
    SELECT *, NULL, feature_template, description_template
    FROM feature_specs
    WHERE NOT contains(feature_template, '{time_window}')
),
candidates AS (
    SELECT *, 1 AS priority FROM expanded
    UNION ALL BY NAME
    SELECT *, 2 AS priority FROM feature_catalog
)
SELECT entity, feature, description, feature_template, category, time_window, fill_value, tags
FROM candidates
QUALIFY row_number() OVER (PARTITION BY entity, feature ORDER BY priority, feature_template) = 1
