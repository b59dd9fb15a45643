SELECT DISTINCT holiday_date FROM holidays WHERE year(holiday_date) IN (2024, 2025)
