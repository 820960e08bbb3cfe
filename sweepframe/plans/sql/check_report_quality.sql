WITH {report_rules}
SELECT response_id, rule, state, count FROM long_rules
