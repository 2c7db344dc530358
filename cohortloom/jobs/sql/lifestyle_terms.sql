-- The terms that contain a drinking or smoking status.
SELECT DISTINCT term FROM expand_codelists
WHERE len(list_filter([
    'Non-drinker', 'Drinker - unspecified', 'Drinker - within limits', 'Drinker - excess/disorder',
    'current or ex-smoker', 'current smoker', 'ex-smoker', 'nicotine or tobacco use', 'non-smoker'
], lambda status: contains(term, status))) > 0
