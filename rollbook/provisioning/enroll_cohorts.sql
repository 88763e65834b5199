SELECT * FROM ${cohort_rows}
