-- uses: demand_observations
SELECT sku, org, count(units) AS observations, sum(units)::DOUBLE / nullif(count(units), 0) AS run_rate
FROM (SELECT sku, org, units, unnest(range(snapshots)) FROM demand_observations)
GROUP BY ALL
