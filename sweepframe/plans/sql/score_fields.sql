WITH {responses}, {scores}
SELECT provider, dataset, field, got, want, error, state FROM scores
