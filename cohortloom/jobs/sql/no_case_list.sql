SELECT * FROM predefined_cases WHERE false
