-- uses: settled_ledger, ledger_refetch_merge
SELECT account, id, coalesce(merged.change, 'removed') AS change,
       CASE WHEN merged.change = 'changed' THEN concat_ws(',',
           if(kept.dt IS DISTINCT FROM merged.dt, 'dt', NULL),
           if(kept.operation_type IS DISTINCT FROM merged.operation_type, 'operation_type', NULL),
           if(kept.instrument_type IS DISTINCT FROM merged.instrument_type, 'instrument_type', NULL),
           if(kept.figi IS DISTINCT FROM merged.figi, 'figi', NULL),
           if(kept.count IS DISTINCT FROM merged.count, 'count', NULL),
           if(kept.unit_price IS DISTINCT FROM merged.unit_price, 'unit_price', NULL),
           if(kept.total_price IS DISTINCT FROM merged.total_price, 'total_price', NULL),
           if(kept.commission IS DISTINCT FROM merged.commission, 'commission', NULL)
       ) END AS changed_fields,
       coalesce(merged.dt, kept.dt) AS dt,
       (coalesce(merged.total_price, 0) - coalesce(kept.total_price, 0))::DECIMAL(24, 6) AS cash_effect
FROM settled_ledger AS kept FULL JOIN ledger_refetch_merge AS merged USING (account, id)
WHERE merged.change IS NULL OR merged.change IN ('added', 'changed')
