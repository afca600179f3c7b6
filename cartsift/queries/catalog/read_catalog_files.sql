-- uses: catalog_entries
SELECT * FROM catalog_entries
