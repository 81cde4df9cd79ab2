SELECT export_file, CAST(export_row AS BIGINT) AS export_row, order_id,
       coalesce(try_strptime(claim_date, '%Y-%m-%d'), try_strptime(claim_date, '%m/%d/%Y'),
                try_strptime(claim_date, '%Y-%m-%d %H:%M:%S'))::DATE AS claim_date,
       claim_type, sub_claim_type,
       CAST(CASE WHEN sub_claim_type = 'Damaged Item' THEN 1 WHEN sub_claim_type = 'Missing Item' THEN 2 ELSE 0 END AS BIGINT) AS sub_claim_type_id,
       CASE WHEN regexp_full_match(case_amount, '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(case_amount AS DOUBLE) ELSE 0.0 END AS case_amount,
       cashflow_type,
       CASE WHEN regexp_full_match(claim_amount, '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(claim_amount AS DOUBLE) ELSE 0.0 END AS claim_amount,
       reason
FROM claim_sheet
