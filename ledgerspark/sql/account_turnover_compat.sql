-- uses: stored_tables turnover_prelude
SELECT * FROM t_turnover_compat
