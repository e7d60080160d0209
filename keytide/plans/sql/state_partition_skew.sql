-- Keys and totals per checkpoint and state partition of the totals operator.
SELECT checkpoint_id, partition_id, count(*) AS keys, CAST(COALESCE(SUM(total), 0) AS BIGINT) AS total,
       count(*) / SUM(count(*)) OVER (PARTITION BY checkpoint_id) AS key_share, max(total) AS max_key_total
FROM state_rows WHERE operator_id = 0 GROUP BY checkpoint_id, partition_id
