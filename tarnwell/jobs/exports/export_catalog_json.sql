SELECT
    entity,
    feature AS id,
    description AS title,
    feature_template AS master_feature,
    CASE
        WHEN c.category IN ('balances', 'credit', 'settlement') THEN 'finance'
        WHEN c.category IN ('logins', 'support', 'browsing') THEN 'engagement'
        ELSE c.category
    END AS category,
    c.category AS subcategory,
    time_window,
    dtype,
    fill_value,
    tags
FROM feature_catalog c
