-- uses: gaps
SELECT * EXCLUDE missing, array_to_string(missing, ',') AS missing_columns FROM gaps WHERE len(missing) > 0
