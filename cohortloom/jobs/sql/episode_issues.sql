SELECT * FROM map_drug_issues
