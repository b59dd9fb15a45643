dd AS (
    SELECT DISTINCT data_date AS d FROM primary_deals WHERE data_date IS NOT NULL
)
