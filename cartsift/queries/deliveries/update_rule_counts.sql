-- uses: archive_and_lines as mined, cells
SELECT family, antecedent, category, n, count(*) FILTER (order_no.is_added) AS n_added, support, confidence
FROM cells JOIN occurrences USING (family, antecedent, category) GROUP BY ALL
