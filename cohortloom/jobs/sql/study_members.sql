SELECT * FROM define_cohort_predefined
