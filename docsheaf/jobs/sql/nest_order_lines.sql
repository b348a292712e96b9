WITH nested AS (
    SELECT l_orderkey, list(
        struct_pack(l_linenumber, l_partkey, l_quantity, l_extendedprice)
        ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST,
            l_quantity NULLS FIRST, l_extendedprice NULLS FIRST
    ) AS entries
    FROM lineitem
    GROUP BY l_orderkey
)
SELECT o_orderkey, o_custkey, o_orderstatus, coalesce(len(entries), 0) AS n_lines,
    coalesce(entries, []) AS lines
FROM orders LEFT JOIN nested ON l_orderkey = o_orderkey
