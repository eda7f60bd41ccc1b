SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1
