-- uses: archive as mined, grid
SELECT family, metric, antecedent, coalesce(COLUMNS(* EXCLUDE (family, metric, antecedent)), 0)
FROM (
    PIVOT (SELECT family, antecedent, lower(category) AS category,
                  unnest(['support', 'confidence']) AS metric, unnest([support, confidence]) AS value FROM grid)
    ON category IN ('apparel', 'automotive', 'baby', 'electronics', 'food', 'home', 'office', 'sports', 'other')
    USING max(value)
)
