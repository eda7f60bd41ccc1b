SELECT cohort_month,
  max(CASE WHEN month_num = 0 THEN retention_percent END) AS month_0,
  max(CASE WHEN month_num = 1 THEN retention_percent END) AS month_1,
  max(CASE WHEN month_num = 2 THEN retention_percent END) AS month_2
FROM cohort_retention GROUP BY 1
