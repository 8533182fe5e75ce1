-- The taken rows that no later run replaced.
-- uses: taken_rows
SELECT * EXCLUDE (replaced_at) FROM taken_rows WHERE replaced_at IS NULL
