WITH {responses}
SELECT response_id, doc_ref, provider, field, value, parsed_ok FROM answers
