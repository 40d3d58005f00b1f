SELECT a_subs, begin_date, activity_type, balances_info, usage FROM raw_data_charges
