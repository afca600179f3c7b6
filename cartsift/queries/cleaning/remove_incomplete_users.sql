-- uses: gaps
SELECT * EXCLUDE missing FROM gaps WHERE len(missing) = 0
