-- The current row per (Store, as_of): latest updated_at, ties to the larger position_id.
SELECT Store, as_of, position_id, updated_at, current_inventory, lead_time_days, daily_demand_rate,
       safety_stock, demand_std_dev, service_level
FROM stock_positions
QUALIFY row_number() OVER (PARTITION BY Store, as_of ORDER BY updated_at DESC, position_id DESC) = 1
