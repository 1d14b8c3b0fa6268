SELECT path, record_no, n_fields, cells FROM data_rows
