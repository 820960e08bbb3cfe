WITH {pv_texts}
SELECT dataset, field, value FROM regex_values
