SELECT code, term FROM codelist_entries WHERE list IN ('prodcodes', 'dmdcodes')
QUALIFY row_number() OVER (PARTITION BY code ORDER BY list != 'prodcodes', row_no) = 1
