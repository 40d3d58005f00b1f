SELECT * FROM calls WHERE starts_with(activity_date, '2017')
