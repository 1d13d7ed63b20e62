SELECT * FROM (
    WITH RECURSIVE walk(start_code, cur, hops, seen, cyc) AS (
        SELECT predecessor_code, predecessor_code, 0, [predecessor_code], false FROM succession_pick
        UNION ALL
        SELECT w.start_code, l.successor_code, w.hops + 1, list_append(w.seen, l.successor_code),
               list_contains(w.seen, l.successor_code)
        FROM walk w JOIN succession_pick l ON w.cur = l.predecessor_code
        WHERE l.successor_code IS NOT NULL AND NOT w.cyc
    ),
    ends AS (SELECT start_code, arg_max(cur, hops) AS cur, max(hops) AS hops, arg_max(cyc, hops) AS cyc
             FROM walk GROUP BY start_code)
    SELECT e.start_code AS predecessor_code,
           CASE WHEN e.cyc THEN NULL ELSE e.cur END AS final_code,
           CAST(e.hops AS INTEGER) AS hops,
           NOT e.cyc AND l.predecessor_code IS NOT NULL AND l.successor_code IS NULL AS ends_in_closure,
           e.cyc AS cyclic
    FROM ends e LEFT JOIN succession_pick l ON e.cur = l.predecessor_code
)
