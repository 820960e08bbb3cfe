WITH {pv_texts}
SELECT 'regex_baseline' AS provider, dataset, field, value FROM regex_values
