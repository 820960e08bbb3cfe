WITH {pv_load}
SELECT * FROM loaded
