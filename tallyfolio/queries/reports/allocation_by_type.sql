-- uses: percent_rounding
SELECT * EXCLUDE (share) FROM percent_rounding WHERE asset_type IS NOT NULL
