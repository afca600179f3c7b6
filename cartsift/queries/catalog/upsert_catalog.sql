-- uses: catalog_entries
WITH per_release AS (
    SELECT id, release_no, arg_max({'category': category, 'price': price}, position) AS entry
    FROM catalog_entries WHERE id IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, entry IS DISTINCT FROM lag(entry, 1, entry) OVER (PARTITION BY id ORDER BY release_no) AS changed
    FROM per_release
)
SELECT id, arg_max(entry, release_no).category AS category, arg_max(entry, release_no).price AS price,
       min(release_no) AS first_release, max(release_no) AS last_release, count(*) FILTER (changed) AS change_count
FROM steps GROUP BY id
