-- uses: minor_sets
SELECT array_to_string(members, ',') AS itemset, len(members)::INTEGER AS set_size, n, support FROM minor_sets
