-- uses: archive as mined, cells
SELECT family, min_support, min_confidence,
       count(*) FILTER (support >= min_support AND confidence >= min_confidence
                        AND (family <> 'category' OR antecedent <> category)) AS rule_count
FROM cells,
     (SELECT unnest([0.001, 0.005, 0.01, 0.02, 0.05]::DOUBLE[]) AS min_support),
     (SELECT unnest([0.2, 0.3, 0.4, 0.5, 0.6, 0.7]::DOUBLE[]) AS min_confidence)
GROUP BY family, min_support, min_confidence
