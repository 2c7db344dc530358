SELECT list_position(['medcodes', 'readcodelist', 'medcodes2'], list) AS tier, code, term,
    CASE WHEN term IN (
        'MVC', 'CRP', 'Hemoglobin', 'TIBC', 'HbA1c', 'plasma_viscosity', 'ESR', 'GGT', 'lymphocyte', 'platelets',
        'AST', 'ALP', 'ferritin', 'MCH', 'calcium_serum', 'neutrophils', 'h_p_ylori', 'glucose',
        'cholesterol_triglycerides', 'bilirubin', 'anti_ttg', 'plasma_proteins', 'BP', 'amylase', 'ALT',
        'urea_serum', 'CA125', 'creatinine_serum', 'albumin_serum', 'WCC', 'creatinine_urine', 'iron'
    ) THEN 'LAB' ELSE 'MEDICAL' END || '//' || term || '//' || code AS mapped_code -- the terms are the lab tests
FROM codelist_entries
WHERE list IN ('medcodes', 'readcodelist', 'medcodes2')
QUALIFY row_number() OVER (PARTITION BY list, code ORDER BY row_no) = 1
