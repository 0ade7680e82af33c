-- Stock snapshots failing an input check, with the first failed check.
SELECT position_id, Store, issue FROM (
    SELECT position_id, Store,
           CASE WHEN current_inventory IS NULL THEN 'inventory_missing'
                WHEN lead_time_days < 0 THEN 'bad_lead_time'
                WHEN service_level IS NULL OR service_level <= 0 OR service_level >= 1 THEN 'bad_service_level'
                WHEN demand_std_dev IS NULL THEN 'deviation_missing'
                WHEN safety_stock < 0 THEN 'bad_safety_stock'
                WHEN daily_demand_rate < 0 THEN 'bad_demand_rate'
           END AS issue
    FROM stock_positions
) WHERE issue IS NOT NULL
