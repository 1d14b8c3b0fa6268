SELECT path, record_no, record_text FROM records WHERE fields IS NULL
