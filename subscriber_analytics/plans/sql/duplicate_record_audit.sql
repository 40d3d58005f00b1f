SELECT 'calls' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows,
       max(n) AS max_copies FROM (SELECT count(*) AS n FROM calls GROUP BY a_subs, b_subs, activity_date, start_time, call_type, b_subs_type, call_duration, lac, cell_id)
UNION ALL
SELECT 'data_sessions' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows,
       max(n) AS max_copies FROM (SELECT count(*) AS n FROM data_sessions GROUP BY a_subs, activity_date, apn, downlink, uplink, duration)
UNION ALL
SELECT 'voice_charges' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows,
       max(n) AS max_copies FROM (SELECT count(*) AS n FROM voice_charges GROUP BY a_subs, b_subs, activity_date, activity_type, core_balance, voice_and_sms_on_net, charge_item_id)
UNION ALL
SELECT 'raw_data_charges' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows,
       max(n) AS max_copies FROM (SELECT count(*) AS n FROM raw_data_charges GROUP BY a_subs, begin_date, in_type, activity_type, accumulators_info, b_subs, b_subs_org, b_subs_org_type, b_subs_type, balances_info, cell_id, charge_item_id, description, end_date, fund_usage_type, msg_type, ocs_comment, psa_subs_type, session_id, spending_limits_info, unit_type_id, usage)
UNION ALL
SELECT 'billing' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows,
       max(n) AS max_copies FROM (SELECT count(*) AS n FROM billing GROUP BY ma_tb, tien, last_updated_file)
UNION ALL
SELECT 'line_status' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows,
       max(n) AS max_copies FROM (SELECT count(*) AS n FROM line_status GROUP BY so_tb, ma_tinh, trang_thai, goi_di, goi_den, last_updated_file)
