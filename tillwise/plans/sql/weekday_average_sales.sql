-- with: weekdays
SELECT rank_no, weekday_no, weekday_name, mean_revenue FROM weekdays
