SELECT path, signature, table_name, n FROM signatures JOIN datasets USING (path)
