-- uses: candidate_workings
SELECT * EXCLUDE (inventory_id, cost, avg_cost, sold_this_week, sold_last_week)
FROM candidate_workings
