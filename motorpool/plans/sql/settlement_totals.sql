SELECT coalesce(sum(cost) FILTER (cost > 0), 0)::DECIMAL(38, 2) AS charged,
    coalesce(-sum(cost) FILTER (cost < 0), 0)::DECIMAL(38, 2) AS refunded,
    charged - refunded AS net
FROM returned
