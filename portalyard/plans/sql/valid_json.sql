SELECT path, crawl_no, document IS NOT NULL AS is_valid FROM files WHERE is_catalog
