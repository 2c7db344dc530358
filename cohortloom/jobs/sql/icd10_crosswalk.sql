SELECT medcodeid AS raw_code, concept, target, meaningful
FROM study_codes JOIN first_dictionary USING (medcodeid) JOIN icd10_targets USING (concept)
