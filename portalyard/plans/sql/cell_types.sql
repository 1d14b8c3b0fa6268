SELECT path, record_no, cid, class AS cell_class, whole AS integer_value, if(class = 'real', number, NULL) AS real_value
FROM cells
