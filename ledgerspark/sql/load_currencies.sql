-- uses: stored_tables
SELECT * FROM s_currencies
