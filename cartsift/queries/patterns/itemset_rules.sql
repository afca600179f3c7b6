-- uses: minor_sets
SELECT array_to_string(a.members, ',') AS antecedent, s.consequent, s.n, s.support,
       s.n / a.n AS confidence, confidence / c.support AS lift
FROM (SELECT *, unnest(members) AS consequent FROM minor_sets WHERE support >= 0.02) s
JOIN minor_sets a ON a.members = [m FOR m IN s.members IF m <> s.consequent]
JOIN minor_sets c ON c.members = [s.consequent]
WHERE confidence >= 0.5
