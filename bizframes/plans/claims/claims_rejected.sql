SELECT s.export_file, CAST(s.export_row AS BIGINT) AS export_row, s.order_id,
       CASE WHEN o.order_id IS NULL THEN 'unknown_order' ELSE 'no_channel' END AS reason
FROM claim_sheet s LEFT JOIN shop_orders o ON s.order_id = o.order_id
WHERE o.order_id IS NULL OR coalesce(o.sales_channel_id, 0) = 0
